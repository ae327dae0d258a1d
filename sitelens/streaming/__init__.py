"""Structured Streaming jobs: windowed hashtag counts, the trending-tags job, post
de-duplication, running page totals, and idempotent batch merges of page totals."""
