"""DuckDB reference SQL for the scheduled job."""

from seekframe.jobs.sql_parts import bm25_top_k


def hits_after_load_sql(load_filter: str = "true") -> str:
    """Return SQL for the expected search hits after loading the passages that match ``load_filter``."""
    unexpired_passages = (
        f"(FROM passages WHERE status IS DISTINCT FROM 'expired' AND {load_filter})"
    )
    hits = bm25_top_k(
        "q.tenant IS NULL OR p.tenant = q.tenant", rows=unexpired_passages
    )
    return f"SELECT *, (SELECT count(*) FROM {unexpired_passages}) AS table_rows FROM {hits}"


SCHEDULED_LOAD_SEARCH = hits_after_load_sql()
