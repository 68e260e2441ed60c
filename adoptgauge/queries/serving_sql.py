"""DuckDB SQL equivalents of the `serving` queries."""

SCORE_DISTRIBUTION = """
SELECT h.dt::VARCHAR AS dt, score, h.dt::VARCHAR AS asof_date, count(*) AS n_rows,
       count(DISTINCT nullif(customer_id, '')) AS customers
FROM segment_history h GROUP BY h.dt, score
"""

SEGMENT_SIZES = """
SELECT h.dt::VARCHAR AS dt, segment, count(*) AS n_rows, count(DISTINCT nullif(customer_id, '')) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY h.dt) AS share, avg(score) AS mean_score
FROM segment_history h GROUP BY h.dt, segment
"""

SEGMENTS_PREVIEW = """
SELECT customer_id, score, segment, dt::VARCHAR AS dt FROM segment_history WHERE customer_id != ''
ORDER BY dt DESC, customer_id, score DESC NULLS LAST, segment LIMIT 10
"""
