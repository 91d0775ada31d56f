"""Reusable DataFrame operators: counting, top-k, ratio joins, sketches and graph iterations."""
