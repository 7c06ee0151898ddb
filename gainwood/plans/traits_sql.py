"""DuckDB reference queries for the review traits jobs."""

from gainwood.plans.common_sql import (
    DRAW,
    TREE_TRAINING_CTES,
    ROUTING_CTES,
    TREE_EVALUATION_CTES,
    attribute_gains_sql,
    facts,
    gains,
    snap_to_zero,
    best_gain_sql,
)
from gainwood.sources.tables import TRAITS


def _in_domain_sql(*columns: str) -> str:
    return " AND ".join(
        f"{name} IN (SELECT value FROM trait_domains WHERE attribute = '{name}')"
        for name in columns
    )


_TRAITS_CTES = f"""
    traits AS (SELECT *, {facts(TRAITS)} AS facts, verdict AS label, {DRAW} < 0.7 AS is_train FROM review_traits),
    clean AS (SELECT review_id, facts, label, is_train FROM traits WHERE {_in_domain_sql(*TRAITS, "verdict")})"""

_VERDICT_TRAINING_CTES = f"""{_TRAITS_CTES},
    domains AS (SELECT attribute, value FROM trait_domains),
    classes AS (SELECT value AS label, ordinal FROM trait_domains WHERE attribute = 'verdict'),
    training AS (SELECT 0 AS tree, facts, label FROM clean WHERE is_train),
    trees AS (SELECT 0 AS tree, greatest(100, count(*) // 1000) AS threshold FROM training)"""


def _verdict_routing_ctes(source: str) -> str:
    return f"""{_TRAITS_CTES},
    inputs AS (SELECT 'verdict_v1' AS model_name, review_id, facts, label FROM {source}), {ROUTING_CTES}"""


def _selection_step_cte(step: int) -> str:
    candidates = f"""
        SELECT chosen, position, attribute, label,
            list_filter(facts, lambda f: f.attribute = attribute OR list_contains(chosen, f.attribute)) AS value
        FROM (SELECT *, unnest(facts, recursive := true), (SELECT chosen FROM step_{step - 1}) AS chosen FROM clean)
        WHERE NOT list_contains(chosen, attribute)"""
    return f"""
    step_{step} AS (
        SELECT {step} AS step, attribute AS trait, gain, list_append(chosen, attribute) AS chosen
        FROM ({best_gain_sql(gains(candidates, "chosen, position, attribute"), "chosen")}))"""


ATTRIBUTE_DOMAINS = f"""
WITH held AS (
        SELECT attribute, value, count(*) AS n_rows
        FROM (SELECT unnest({facts([*TRAITS, "verdict"])}, recursive := true) FROM review_traits) GROUP BY ALL),
    declared AS (SELECT * FROM trait_domains WHERE attribute IN {(*TRAITS, "verdict")})
SELECT attribute, value, ordinal, coalesce(held.n_rows, 0) AS n_rows,
    CASE WHEN held.n_rows IS NULL THEN 'unused' WHEN ordinal IS NOT NULL THEN 'used'
         WHEN value IS NULL THEN 'missing' ELSE 'undeclared' END AS status
FROM held FULL JOIN declared USING (attribute, value)"""

TRAIT_PAIR_GAIN = f"""
WITH {_TRAITS_CTES},
    pairs AS (
        SELECT a.attribute AS trait_a, b.attribute AS trait_b, a.value AS value_a, b.value AS value_b, label AS verdict
        FROM (SELECT *, unnest(facts) AS b FROM (SELECT *, unnest(facts) AS a FROM clean))
        WHERE a.position < b.position),
    alone AS ({attribute_gains_sql("clean")}),
    joint AS ({gains("SELECT *, (value_a, value_b) AS value, verdict AS label FROM pairs", "trait_a, trait_b")}),
    mutual AS ({gains("SELECT *, value_a AS value, value_b AS label FROM pairs", "trait_a, trait_b")})
SELECT trait_a, trait_b, {snap_to_zero("joint.gain")} AS joint_gain, {snap_to_zero("joint.gain - a.gain - b.gain")} AS interaction,
    {snap_to_zero("mutual.gain")} AS mutual_information
FROM joint JOIN mutual USING (trait_a, trait_b)
JOIN alone AS a ON a.attribute = trait_a JOIN alone AS b ON b.attribute = trait_b"""

FORWARD_TRAIT_SELECTION = f"""
WITH {_TRAITS_CTES}, step_0 AS (SELECT []::VARCHAR[] AS chosen), {",".join(map(_selection_step_cte, range(1, 6)))}
SELECT step, trait, {snap_to_zero("gain")} AS joint_gain,
    count(DISTINCT list_filter(facts, lambda f: list_contains(chosen, f.attribute))) AS n_combinations
FROM ({" UNION ALL ".join(f"FROM step_{step}" for step in range(1, 6))}), clean GROUP BY step, trait, gain"""

ID3_TRAIN_TRAITS = f"WITH RECURSIVE {_VERDICT_TRAINING_CTES}, {TREE_TRAINING_CTES} SELECT * EXCLUDE (tree, n_helpful) FROM nodes"

CLASSIFY_TRAITS = f"""
WITH RECURSIVE {_VERDICT_TRAINING_CTES},
    testing AS (SELECT 0 AS tree, facts, label FROM traits WHERE NOT is_train AND {_in_domain_sql("verdict")}),
    {TREE_EVALUATION_CTES},
    pairs AS (
        SELECT label AS verdict, prediction, count(*) AS n_rows
        FROM testing
        LEFT JOIN (SELECT facts, prediction FROM steps JOIN nodes USING (path) WHERE kind = 'leaf') AS ends
            ON testing.facts IS NOT DISTINCT FROM ends.facts
        GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY verdict) AS share,
    100 * sum(if(verdict = prediction, n_rows, 0)) OVER () / sum(n_rows) OVER () AS accuracy_pct
FROM pairs"""

NAIVE_BAYES_BASELINE = f"""
WITH {_TRAITS_CTES},
    held AS (SELECT review_id, label, is_train, unnest(facts, recursive := true) FROM clean),
    sizes AS (SELECT label AS class, count(*) AS n FROM clean WHERE is_train GROUP BY ALL),
    seen AS (SELECT label AS class, attribute, value, count(*) AS m FROM held WHERE is_train GROUP BY ALL),
    factors AS (
        SELECT class, n, attribute, value,
            (coalesce(m, 0) + 1) / (n + count(*) OVER (PARTITION BY class, attribute)) AS factor
        FROM (SELECT * FROM trait_domains, sizes) LEFT JOIN seen USING (class, attribute, value)),
    weights AS (
        SELECT review_id, class, n * product(factor) AS weight
        FROM held JOIN factors USING (attribute, value) WHERE NOT is_train GROUP BY review_id, class, n),
    best AS (
        SELECT *, weight / sum(weight) OVER review AS probability FROM weights
        WINDOW review AS (PARTITION BY review_id) QUALIFY weight >= max(weight) OVER review * (1 - 1e-9))
SELECT review_id, label AS verdict, min(class) AS prediction, arg_min(probability, class) AS probability
FROM clean LEFT JOIN best USING (review_id) WHERE NOT is_train GROUP BY review_id, label"""

SCORE_TRAITS = f"""
WITH RECURSIVE {_verdict_routing_ctes("traits")}
SELECT review_id, node_id, depth, prediction,
    CASE WHEN label IS NOT NULL THEN coalesce(prediction = label, false) END AS is_correct
FROM routed"""

NODE_ROW_COUNTS = f"""
WITH RECURSIVE {_verdict_routing_ctes("traits")},
    passing AS (
        SELECT node_id, count(*) AS n FROM inputs JOIN moves ON inputs.facts IS NOT DISTINCT FROM moves.facts
        GROUP BY ALL),
    stopping AS (SELECT node_id, count(*) AS n FROM routed GROUP BY ALL)
SELECT node_id, kind, coalesce(passing.n, 0) AS n_rows, coalesce(stopping.n, 0) AS n_stopped
FROM saved_trees LEFT JOIN passing USING (node_id) LEFT JOIN stopping USING (node_id) WHERE model_name = 'verdict_v1'"""

TREE_RULES = f"""
WITH RECURSIVE {_verdict_routing_ctes("traits WHERE verdict IS NOT NULL")},
    rules AS (
        SELECT min(node_id) AS node_id, '' AS rule FROM saved_trees WHERE model_name = 'verdict_v1'
        UNION ALL
        SELECT child.node_id, concat_ws(' AND ', nullif(rule, ''), here.split_attribute || '=' || child.branch_value)
        FROM rules JOIN saved_trees AS here USING (node_id)
        JOIN saved_trees AS child ON child.parent_id = here.node_id),
    shares AS (SELECT label AS prediction, count(*) / sum(count(*)) OVER () AS share FROM inputs GROUP BY label)
SELECT node_id, prediction, rule, depth AS n_conditions, count(*) AS n_rows,
    count(*) FILTER (label = prediction) AS n_correct, n_correct / n_rows AS confidence, confidence / share AS lift
FROM routed JOIN rules USING (node_id) LEFT JOIN shares USING (prediction)
WHERE kind = 'leaf' GROUP BY node_id, prediction, rule, depth, share"""

EXPLAIN_PREDICTIONS = f"""
WITH RECURSIVE {_verdict_routing_ctes("traits")},
    passing AS (
        SELECT review_id, label, prediction, moves.node_id, moves.depth AS step
        FROM routed JOIN moves ON routed.facts IS NOT DISTINCT FROM moves.facts),
    judged AS (
        SELECT node_id, histogram(label) AS counts, count(*) AS n FROM passing WHERE label IS NOT NULL GROUP BY ALL),
    shares AS (
        SELECT *, coalesce(last_value(coalesce(counts[prediction], 0) / n IGNORE NULLS) OVER way, 0) AS share
        FROM passing LEFT JOIN judged USING (node_id) WHERE prediction IS NOT NULL
        WINDOW way AS (PARTITION BY review_id ORDER BY step))
SELECT review_id, step, lag(split_attribute) OVER way AS trait, branch_value AS value, shares.prediction, share,
    {snap_to_zero("share - lag(share) OVER way")} AS contribution
FROM shares JOIN saved_trees USING (node_id) WINDOW way AS (PARTITION BY review_id ORDER BY step) QUALIFY step > 0"""
