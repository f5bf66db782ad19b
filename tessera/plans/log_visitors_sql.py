"""Reference SQL (DuckDB dialect) for the jobs in :mod:`tessera.plans.log_visitors` that are exact."""

from tessera.plans.access_logs_sql import LOG_REJECTED_LINES

LOG_REJECT_SHAPES = f"""WITH l AS MATERIALIZED (SELECT row_number() OVER () AS id, log_file, line, string_split(line, ' ') AS pieces
  FROM ({LOG_REJECTED_LINES}) r),
p AS (SELECT id, len(pieces) AS size, unnest(pieces) AS piece, unnest(range(len(pieces))) AS place FROM l),
c AS (SELECT *, count(*) OVER (PARTITION BY size, place, piece) AS same, count(*) OVER (PARTITION BY size, place) AS every FROM p),
s AS (SELECT id, string_agg(CASE WHEN 2 * same > every THEN piece ELSE '<*>' END, ' ' ORDER BY place) AS shape FROM c GROUP BY id)
SELECT shape, count(*) AS lines, count(DISTINCT log_file) AS log_files, min(line) AS example FROM l JOIN s USING (id) GROUP BY shape"""
