"""Spark jobs that turn crawled game-store pages into a clean, keyed catalog."""
