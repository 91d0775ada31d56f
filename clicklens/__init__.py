"""Search click-log reports and analytics as Spark DataFrame jobs.

``clicklens.jobs`` holds one ready-to-run job per report or analysis;
``clicklens.plans`` the DataFrame plans behind them; ``clicklens.operators``,
``clicklens.functions`` and ``clicklens.sources`` the reusable parts; and
``clicklens.streaming`` the Structured Streaming variants.
"""

__version__ = "0.1.0"
