"""Common table expressions shared by the jobs' DuckDB reference queries.

They share no code or algorithm with the Spark operators, so they provide an independent check: trees
are trained by a recursive query that routes rows to child nodes, and gain is computed as mutual information.
A row's attributes are stored in ``facts``, a list of ``position``, ``attribute`` and ``value`` structs.
"""

from collections.abc import Sequence

ATTRIBUTES = ("verified_purchase", "vine", "body_bucket", "star_bucket")


def facts(columns: Sequence[str]) -> str:
    """Return SQL that packs the given columns into a ``facts`` list."""
    structs = (
        f"{{position: {position}, attribute: '{name}', value: {name}::VARCHAR}}"
        for position, name in enumerate(columns)
    )
    return f"[{', '.join(structs)}]"


def fact_value(attribute: str) -> str:
    """Return SQL that looks up an attribute's value in a row's ``facts``."""
    return f"list_filter(facts, lambda f: f.attribute = {attribute})[1].value"


def parse_integer(text: str) -> str:
    """Return SQL that parses text as a 32-bit integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INT)::BIGINT END"


def exceeds_cutoff(cutoff_pct: str) -> str:
    """Return a SQL predicate for whether a row's percentage of helpful votes exceeds the cutoff."""
    helpful = parse_integer("helpful_votes")
    total = parse_integer("total_votes")
    return f"coalesce((100 * {helpful} - {cutoff_pct} * {total}) * sign({total}) > 0, false)"


def snap_to_zero(value: str) -> str:
    """Return SQL that rounds near-zero values to zero to remove floating-point noise."""
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END"


DRAW = "('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT / 4294967296"


def with_attributes_sql(source: str) -> str:
    """Return a query that adds ``body_length``, the attributes and ``facts`` to raw reviews."""
    return rf"""
    SELECT *, {facts(ATTRIBUTES)} AS facts FROM (
        SELECT * REPLACE (
                coalesce(vine IN ('Y', 'y'), false) AS vine,
                coalesce(verified_purchase IN ('Y', 'y'), false) AS verified_purchase),
            length(regexp_replace(coalesce(review_body, ''), '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g'))::INT
                AS body_length,
            CASE WHEN body_length < 100 THEN 1 WHEN body_length < 300 THEN 2 ELSE 3 END AS body_bucket,
            CASE coalesce({parse_integer("star_rating")}, 5) WHEN 5 THEN 5 WHEN 1 THEN 1 ELSE 2 END AS star_bucket
        FROM {source})"""


def features(source: str = "reviews") -> str:
    """Return the CTEs ``features`` (labelled rows with their train/test assignment), ``domains`` and ``classes``."""
    return f"""
    features AS (
        SELECT *, {exceeds_cutoff("50")} AS helpful, helpful::VARCHAR AS label, {DRAW} AS draw, draw < 0.7 AS is_train
        FROM ({with_attributes_sql(source)})),
    domains(attribute, value) AS (
        SELECT attribute, unnest(declared) FROM (VALUES
            ('verified_purchase', ['true', 'false']), ('vine', ['true', 'false']),
            ('body_bucket', ['1', '2', '3']), ('star_bucket', ['1', '2', '5'])) AS listed(attribute, declared)),
    classes(label, ordinal) AS (VALUES ('true', 1), ('false', 2))"""


def gains(rows_sql: str, keys: str) -> str:
    """Return a query for ``n_rows``, ``entropy`` and raw ``gain`` by ``keys``, from ``value`` and ``label`` columns."""
    return f"""
    SELECT {keys}, sum(n)::BIGINT AS n_rows, count(DISTINCT label) AS n_labels,
        sum(n / n_all * log2(n_all / n_label)) AS entropy,
        sum(n / n_all * log2(n * n_all / (n_value * n_label))) AS gain
    FROM (
        SELECT {keys}, label, count(*)::DOUBLE AS n,
            sum(count(*)) OVER (PARTITION BY {keys})::DOUBLE AS n_all,
            sum(count(*)) OVER (PARTITION BY {keys}, value)::DOUBLE AS n_value,
            sum(count(*)) OVER (PARTITION BY {keys}, label)::DOUBLE AS n_label
        FROM ({rows_sql}) GROUP BY {keys}, value, label)
    GROUP BY {keys}"""


def attribute_gains_sql(source: str, keys: str = "") -> str:
    """Return the ``gains`` query for every attribute in a source's ``facts``, grouped by ``keys``."""
    keys = f"{keys}, " if keys else ""
    return gains(
        f"SELECT {keys}label, unnest(facts, recursive := true) FROM {source}",
        f"{keys}position, attribute",
    )


def best_gain_sql(gains_sql: str, keys: str, order_by: str = "position") -> str:
    """Return a query for the highest-gain row in each group of ``keys``, breaking ties by ``order_by``."""
    return f"""
    SELECT * FROM (SELECT * FROM ({gains_sql}) QUALIFY gain >= max(gain) OVER (PARTITION BY {keys}) - 1e-12)
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"""


_SPLITS = best_gain_sql(
    f"SELECT * FROM ({attribute_gains_sql('visits', 'tree, threshold, path')}) WHERE n_rows > threshold AND n_labels > 1",
    "tree, path",
)

# Requires trees(tree, threshold), training(tree, facts, label), domains and classes. Defines nodes.
TREE_TRAINING_CTES = f"""
    visits AS (
        SELECT tree, threshold, '' AS path, 0 AS depth, facts, label FROM training JOIN trees USING (tree)
        UNION ALL
        SELECT tree, visits.threshold, path || '/' || best.attribute || '=' || {fact_value("best.attribute")}, depth + 1,
            list_filter(facts, lambda f: f.attribute != best.attribute), label
        FROM visits JOIN ({_SPLITS}) AS best USING (tree, path)),
    splits AS (SELECT tree, path, attribute, gain FROM ({_SPLITS})),
    reached AS (
        SELECT tree, path, depth, sum(n)::BIGINT AS n_rows, sum(n) FILTER (label = 'true')::BIGINT AS n_helpful,
            first(label ORDER BY n DESC, ordinal, label) AS majority
        FROM (SELECT tree, path, depth, label, count(*) AS n FROM visits GROUP BY ALL) JOIN classes USING (label)
        GROUP BY ALL),
    places AS (
        SELECT tree, '' AS path, 0 AS depth FROM trees
        UNION ALL
        SELECT tree, path || '/' || attribute || '=' || value, depth + 1
        FROM splits JOIN reached USING (tree, path) JOIN domains USING (attribute)),
    nodes AS (
        SELECT tree, path, depth,
            CASE WHEN attribute IS NOT NULL THEN 'split' WHEN majority IS NULL THEN 'empty' ELSE 'leaf' END AS kind,
            attribute AS split_attribute, {snap_to_zero("gain")} AS gain,
            CASE WHEN attribute IS NULL THEN majority END AS prediction,
            coalesce(n_rows, 0) AS n_rows, coalesce(n_helpful, 0) AS n_helpful
        FROM places LEFT JOIN splits USING (tree, path) LEFT JOIN reached USING (tree, path, depth))"""

HELPFULNESS_NODE_COLUMNS = "path, depth, kind, split_attribute, gain, prediction::BOOLEAN AS prediction, n_rows, n_helpful"

# Also requires testing(tree, facts, label, ...). Defines scored (test rows at their final node) and outcomes per tree.
TREE_EVALUATION_CTES = f"""{TREE_TRAINING_CTES},
    steps AS (
        SELECT DISTINCT tree, facts, '' AS path FROM testing
        UNION ALL
        SELECT tree, facts, path || '/' || attribute || '=' || {fact_value("splits.attribute")}
        FROM steps JOIN splits USING (tree, path)),
    scored AS (
        SELECT *, coalesce(prediction = label, false) AS is_correct, coalesce(n_helpful / nullif(n_rows, 0), 0) AS score
        FROM testing JOIN steps USING (tree, facts) JOIN nodes USING (tree, path) WHERE kind != 'split'),
    outcomes AS (
        SELECT * REPLACE (coalesce(n_test, 0) AS n_test, coalesce(n_correct, 0) AS n_correct),
            100 * n_correct / n_test AS accuracy_pct
        FROM trees
        JOIN (SELECT tree, max(n_rows) AS n_train, max(split_attribute) FILTER (depth = 0) AS root_attribute,
                  count(*) AS n_nodes FROM nodes GROUP BY tree) USING (tree)
        LEFT JOIN (SELECT tree, count(*) AS n_test, count(*) FILTER (is_correct) AS n_correct
                   FROM scored GROUP BY tree) USING (tree))"""


def default_tree_ctes(
    test_sql: str = "SELECT * FROM features WHERE NOT is_train",
) -> str:
    """Return ``TREE_EVALUATION_CTES`` and its inputs for a single helpfulness tree trained on all training reviews."""
    return f"""{features()},
    trees(tree, threshold) AS (VALUES (0, 10000)),
    training AS (SELECT 0 AS tree, facts, label FROM features WHERE is_train),
    testing AS (SELECT 0 AS tree, * FROM ({test_sql})),
    {TREE_EVALUATION_CTES}"""


def routing_ctes(nodes_table: str) -> str:
    """Return CTEs that route ``inputs(model_name, facts, ...)`` through the trees in ``nodes_table``.

    ``moves`` holds every visited node, and ``routed`` holds each input with its final node.
    """
    return f"""
    moves AS (
        SELECT model_name, facts, node_id, 0 AS depth
        FROM (SELECT DISTINCT model_name, facts FROM inputs)
        JOIN (SELECT model_name, min(node_id) AS node_id FROM {nodes_table} GROUP BY ALL) USING (model_name)
        UNION ALL
        SELECT moves.model_name, facts, child.node_id, depth + 1
        FROM moves JOIN {nodes_table} AS here USING (node_id)
        JOIN {nodes_table} AS child ON child.parent_id = here.node_id AND child.model_name = here.model_name
            AND child.branch_value = {fact_value("here.split_attribute")}
        WHERE here.kind = 'split'),
    stops AS (
        SELECT model_name, facts, arg_max(node_id, depth) AS node_id, max(depth) AS depth FROM moves GROUP BY ALL),
    routed AS (
        SELECT inputs.*, node_id, depth, kind, CASE WHEN kind = 'leaf' THEN prediction END AS prediction
        FROM inputs LEFT JOIN stops
            ON inputs.model_name = stops.model_name AND inputs.facts IS NOT DISTINCT FROM stops.facts
        LEFT JOIN {nodes_table} USING (node_id))"""


ROUTING_CTES = routing_ctes("saved_trees")

DISTINCT_NEW_REVIEWS = with_attributes_sql("(SELECT DISTINCT * FROM new_reviews)")

NEW_REVIEW_ROUTING_CTES = f"""
    inputs AS (SELECT 'helpful_v6' AS model_name, * FROM ({DISTINCT_NEW_REVIEWS})), {ROUTING_CTES}"""

LABELLED_VOTES_CTE = f"""votes AS (SELECT review_id, update_id, updated_at, {exceeds_cutoff("50")} AS helpful FROM vote_updates)"""

# Defines lines (each classified as header, malformed or record) and records (the fields of the well-formed lines).
PARSED_LINES_CTES = """
    lines AS (
        SELECT *, string_split(line, chr(9)) AS fields,
            CASE WHEN line = (SELECT first(line ORDER BY file_name, line_no) FROM review_lines) THEN 'header'
                 WHEN len(string_split(rtrim(line, chr(9)), chr(9))) < 14 THEN 'malformed' ELSE 'record' END AS role
        FROM review_lines),
    records AS (
        SELECT file_name, fields[3] AS review_id, fields[7] AS product_category, fields[8] AS star_rating,
            fields[9] AS helpful_votes, fields[10] AS total_votes, fields[11] AS vine,
            fields[12] AS verified_purchase, fields[14] AS review_body
        FROM lines WHERE role = 'record')"""
