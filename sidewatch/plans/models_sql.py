"""DuckDB reference SQL for the only model with an exactly specified result."""


def _backfit_iteration_sql(iteration: int) -> str:
    return f"""
    events_{iteration} AS MATERIALIZED (
        SELECT adverse_event, sum(score - mean - effect) / (count(*) + 10) AS effect
        FROM used JOIN drugs_{iteration - 1} USING (drug_name) GROUP BY adverse_event),
    drugs_{iteration} AS MATERIALIZED (
        SELECT drug_name, sum(score - mean - effect) / (count(*) + 10) AS effect
        FROM used JOIN events_{iteration} USING (adverse_event) GROUP BY drug_name)"""


ADJUSTED_DRUG_SERIOUSNESS = f"""
    WITH used AS MATERIALIZED (
        SELECT drug_name, adverse_event, seriousness_score AS score,
            avg(seriousness_score) OVER () AS mean
        FROM reports
        WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL AND score BETWEEN 1 AND 10),
    drugs_0 AS (SELECT DISTINCT drug_name, 0::DOUBLE AS effect FROM used),
    {",".join(_backfit_iteration_sql(iteration) for iteration in range(1, 11))}
    SELECT drug_name, count(*) AS scored_rows, avg(score) AS avg_seriousness,
        max(mean + effect) AS adjusted_seriousness
    FROM used JOIN drugs_10 USING (drug_name) GROUP BY drug_name"""
