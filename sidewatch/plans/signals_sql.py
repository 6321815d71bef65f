"""DuckDB reference SQL for signal detection and drug comparisons."""

from sidewatch.plans.fragments_sql import ARCHIVE, HAS_REQUIRED_FIELDS, HOSPITAL

_COMPLETE_REPORTS = f"(SELECT * FROM {ARCHIVE} WHERE {HAS_REQUIRED_FIELDS})"


def _contingency_table_sql(source: str, group_expr: str = "'all'") -> str:
    return f"""(
        SELECT compared_within, drug_name, adverse_event, count(*)::HUGEINT AS a,
            sum(count(*)) OVER (PARTITION BY compared_within, drug_name) - a AS b,
            sum(count(*)) OVER (PARTITION BY compared_within, adverse_event) - a AS c,
            sum(count(*)) OVER (PARTITION BY compared_within) AS n, n - a - b - c AS d
        FROM (SELECT drug_name, adverse_event, {group_expr} AS compared_within FROM {source} WHERE {HAS_REQUIRED_FIELDS})
        GROUP BY compared_within, drug_name, adverse_event)"""


_CONTINGENCY_TABLE = _contingency_table_sql("reports")

_PRR = "if(c > 0, (a / (a + b)) / (c / (c + d)), NULL)"
_MARGIN_PRODUCT = "((a + b) * (c + d) * (a + c) * (b + d))"
_YATES_DIFFERENCE = "greatest(0, 2 * abs(a * d - b * c) - n)"
_IS_SIGNAL = f"""(a >= 3 AND c > 0 AND {_MARGIN_PRODUCT} > 0 AND a * (c + d) >= 2 * c * (a + b)
    AND n * {_YATES_DIFFERENCE} * {_YATES_DIFFERENCE} >= 16 * {_MARGIN_PRODUCT})"""

DISPROPORTIONALITY_SIGNALS = f"""
    SELECT drug_name, adverse_event, a::BIGINT AS a, b::BIGINT AS b, c::BIGINT AS c, d::BIGINT AS d,
        {_PRR} AS prr, if(b * c * d > 0, a * d / (b * c), NULL) AS ror,
        ror * exp(-1.96 * sqrt(1 / a + 1 / nullif(b, 0) + 1 / nullif(c, 0) + 1 / nullif(d, 0)))
            AS ror_lower,
        n * {_YATES_DIFFERENCE} * {_YATES_DIFFERENCE} / nullif(4 * {_MARGIN_PRODUCT}, 0) AS chi_square,
        log2((a::DOUBLE + 0.5) / ((a + b) * (a + c) / n + 0.5)) AS information_component,
        {_IS_SIGNAL} AS is_signal
    FROM {_CONTINGENCY_TABLE} WHERE a >= 3"""

STRATIFIED_SIGNALS = f"""
    WITH used AS (SELECT *, dense_rank() OVER (ORDER BY age_group, country) AS stratum FROM {_COMPLETE_REPORTS}),
    pairs AS (
        SELECT drug_name, adverse_event, a::BIGINT AS pair_reports,
            a * d / nullif(b * c, 0) AS crude_ror
        FROM {_CONTINGENCY_TABLE} WHERE a >= 3),
    tables AS (
        SELECT pairs.*, coalesce(together, 0) AS a, drug - a AS b, coalesce(event, 0) - a AS c,
            n, n - a - b - c AS d
        FROM pairs
        JOIN (SELECT drug_name, stratum, count(*) AS drug FROM used GROUP BY ALL) USING (drug_name)
        JOIN (SELECT stratum, count(*) AS n FROM used GROUP BY ALL) USING (stratum)
        LEFT JOIN (SELECT adverse_event, stratum, count(*) AS event FROM used GROUP BY ALL)
            USING (adverse_event, stratum)
        LEFT JOIN (
            SELECT drug_name, adverse_event, stratum, count(*) AS together FROM used GROUP BY ALL)
            USING (drug_name, adverse_event, stratum))
    SELECT drug_name, adverse_event, pair_reports, crude_ror,
        sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_ror
    FROM tables GROUP BY ALL"""

WITHIN_CLASS_SIGNALS = f"""
    SELECT compared_within AS drug_class, drug_name, adverse_event, a::BIGINT AS pair_reports,
        n::BIGINT AS class_reports, {_PRR} AS prr, {_IS_SIGNAL} AS is_signal
    FROM {_contingency_table_sql("reports JOIN drug_catalog USING (drug_name)", "drug_catalog.drug_class")}
    WHERE a >= 3"""

MASKED_SIGNALS = f"""
    WITH pairs AS (
        SELECT *, {_PRR} AS prr, {_IS_SIGNAL} AS passes,
            row_number() OVER (PARTITION BY adverse_event ORDER BY a DESC, drug_name) AS place
        FROM {_CONTINGENCY_TABLE})
    SELECT drug_name, adverse_event, a::BIGINT AS pair_reports, masking_drug, prr,
        {_PRR} AS unmasked_prr
    FROM (
        SELECT p.drug_name, adverse_event, m.drug_name AS masking_drug, p.prr,
            p.a, p.b, p.c - m.a AS c, p.d - m.b AS d, p.n - m.a - m.b AS n
        FROM pairs p JOIN pairs m USING (adverse_event)
        WHERE m.place = 1 AND p.place > 1 AND NOT p.passes)
    WHERE {_IS_SIGNAL}"""

SIGNAL_REPLICATION = f"""
    SELECT *, CASE WHEN archive_reports > 0 AND feed_reports > 0 THEN 'replicated'
        WHEN feed_reports > 0 THEN 'emerging' ELSE 'unreplicated' END AS status
    FROM (
        SELECT drug_name, adverse_event, a::BIGINT AS archive_reports, {_PRR} AS archive_prr
        FROM {_CONTINGENCY_TABLE} WHERE {_IS_SIGNAL})
    FULL JOIN (
        SELECT drug_name, adverse_event, a::BIGINT AS feed_reports, {_PRR} AS feed_prr
        FROM {_contingency_table_sql("report_feed")} WHERE {_IS_SIGNAL}) USING (drug_name, adverse_event)"""

HOSPITALIZATION_RATE_SIGNALS = f"""
    WITH pairs AS (
        SELECT drug_name, adverse_event, count(*) AS n, count(*) FILTER (hospital) AS stays,
            stays / n AS p, 1.96::DOUBLE AS z
        FROM {_COMPLETE_REPORTS} WHERE outcome IS NOT NULL GROUP BY drug_name, adverse_event)
    SELECT drug_name, adverse_event, n AS pair_reports, stays AS hospitalization_count,
        p AS hospital_share,
        (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
            AS share_lower,
        sum(stays) OVER () / sum(n) OVER () AS overall_share
    FROM pairs QUALIFY stays >= 3 AND share_lower > overall_share"""

SIGNAL_FIRST_DETECTION = f"""
    WITH tables AS (
        SELECT DISTINCT drug_name, adverse_event, report_month,
            min(report_month) OVER (PARTITION BY drug_name, adverse_event) AS first_month,
            (count(*) OVER (PARTITION BY drug_name, adverse_event ORDER BY month))::HUGEINT AS a,
            count(*) OVER (PARTITION BY drug_name ORDER BY month) - a AS b,
            count(*) OVER (PARTITION BY adverse_event ORDER BY month) - a AS c,
            count(*) OVER (ORDER BY month) AS n, n - a - b - c AS d
        FROM {_COMPLETE_REPORTS} WHERE day IS NOT NULL)
    SELECT drug_name, adverse_event, first_month, report_month AS signal_month,
        a::BIGINT AS pair_reports, {_PRR} AS prr
    FROM tables WHERE {_IS_SIGNAL}
    QUALIFY row_number() OVER (PARTITION BY drug_name, adverse_event ORDER BY report_month) = 1"""

REPORTING_SPIKES = f"""
    WITH counted AS (
        SELECT DISTINCT drug_name, adverse_event, report_month,
            count(*) OVER (PARTITION BY drug_name, adverse_event, month) AS pair_reports,
            count(*) OVER (PARTITION BY drug_name, adverse_event ORDER BY month
                RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING) AS pair_before,
            count(*) OVER (PARTITION BY month) AS all_now,
            count(*) OVER (ORDER BY month RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING) AS all_before
        FROM {_COMPLETE_REPORTS} WHERE day IS NOT NULL)
    SELECT drug_name, adverse_event, report_month, pair_reports,
        pair_before * all_now / nullif(all_before, 0) AS expected_reports,
        (pair_reports - expected_reports) / sqrt(expected_reports + 1) AS spike_score
    FROM counted WHERE pair_reports >= 5 AND spike_score > 3"""

SIGNAL_CASE_LISTING = f"""
    SELECT (dense_rank() OVER (ORDER BY hospitalization_count DESC,
        drug_name NULLS FIRST, adverse_event NULLS FIRST))::INT AS position, *
    FROM (
        SELECT count(*) OVER (PARTITION BY drug_name, adverse_event) AS hospitalization_count, *
        FROM reports WHERE report_id IS NOT NULL AND {HOSPITAL})
    QUALIFY position <= 15"""

_PATTERN_COLUMNS = ("drug_name", "adverse_event", "age_group", "country", "source_type")
HOSPITALIZATION_PATTERNS = f"""
    WITH used AS (
        SELECT *, count(*) OVER () AS n, count(*) FILTER (hospital) OVER () AS h
        FROM {ARCHIVE} WHERE report_id IS NOT NULL AND outcome IS NOT NULL)
    SELECT {", ".join(_PATTERN_COLUMNS)}, count(*) AS matching_reports,
        count(*) FILTER (hospital) AS hospitalization_count,
        hospitalization_count / matching_reports AS confidence, confidence / (max(h) / max(n)) AS lift
    FROM used GROUP BY CUBE ({", ".join(_PATTERN_COLUMNS)})
    HAVING {" AND ".join(f"(grouping({column}) = 1 OR {column} IS NOT NULL)" for column in _PATTERN_COLUMNS)}
        AND hospitalization_count >= 5 AND 1000 * hospitalization_count >= max(h)
        AND 2 * hospitalization_count * max(n) >= 3 * matching_reports * max(h)"""

SIMILAR_DRUGS = f"""
    WITH profiles AS (
        SELECT drug_name, adverse_event, count(*) AS n,
            sqrt(sum(count(*) * count(*)) OVER (PARTITION BY drug_name)) AS length
        FROM reports SEMI JOIN drug_catalog USING (drug_name) WHERE {HAS_REQUIRED_FIELDS}
        GROUP BY drug_name, adverse_event QUALIFY sum(count(*)) OVER (PARTITION BY drug_name) >= 10),
    compared AS (
        SELECT x.drug_name, y.drug_name AS similar_drug,
            sum(x.n * y.n) / max(x.length * y.length) AS similarity, count(*) AS shared_events
        FROM profiles x JOIN profiles y USING (adverse_event)
        WHERE x.drug_name <> y.drug_name GROUP BY ALL)
    SELECT *, (row_number() OVER (
        PARTITION BY drug_name ORDER BY round(similarity, 9) DESC, similar_drug))::INT AS position
    FROM compared QUALIFY position <= 5"""
