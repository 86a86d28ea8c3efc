"""DuckDB reference queries for ``fourfold.plans.ratings``, with training unrolled into CTEs."""

from fourfold.plans.feeds_sql import READ_RATING_FILES

_OTHER_AXIS = {"user": "item", "item": "user"}

_VALID_RATINGS = """
SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score)
"""
_CLUSTERED_RATINGS = f"""
SELECT * FROM ({_VALID_RATINGS}) JOIN user_starts USING (user_id) JOIN item_starts USING (item_id)
"""


def _block_means_sql(clustered_ratings: str, shape: tuple[int, int] = (20, 20)) -> str:
    return f"""
    SELECT user_cluster, item_cluster, count(score) AS n, coalesce(avg(score), 0) AS mean
    FROM (SELECT (range // {shape[1]})::INTEGER AS user_cluster,
                 (range % {shape[1]})::INTEGER AS item_cluster FROM range({shape[0] * shape[1]}))
    LEFT JOIN {clustered_ratings} USING (user_cluster, item_cluster)
    GROUP BY user_cluster, item_cluster
    """


def _candidate_errors_sql(clustered_ratings: str, blocks: str, axis: str) -> str:
    return f"""
    SELECT {axis}_id, b.{axis}_cluster AS candidate, count(*) AS n, sum((score - mean) ^ 2) AS error
    FROM {clustered_ratings} JOIN {blocks} AS b USING ({_OTHER_AXIS[axis]}_cluster) GROUP BY 1, 2
    """


def _best_cluster_sql(errors: str, axis: str) -> str:
    return f"""
    SELECT {axis}_id, min(n) AS n, min(candidate) AS new_cluster,
           arg_min(error, candidate) AS new_error
    FROM (SELECT *, min(error) OVER (PARTITION BY {axis}_id) AS least FROM ({errors}))
    WHERE error <= least + 1e-9 * (1 + least) GROUP BY {axis}_id
    """


def _training_ctes(
    clustered_ratings: str = _CLUSTERED_RATINGS, shape: tuple[int, int] = (20, 20)
) -> str:
    """Build the per-step CTEs ``tagged0`` to ``tagged20`` and ``blocks0`` to ``blocks20``."""
    ctes = {"tagged0": clustered_ratings, "blocks0": _block_means_sql("tagged0", shape)}
    for step, axis in enumerate(["user", "item"] * 10):
        best_clusters = _best_cluster_sql(
            _candidate_errors_sql(f"tagged{step}", f"blocks{step}", axis), axis
        )
        ctes[f"tagged{step + 1}"] = f"""
        SELECT user_id, item_id, score, {_OTHER_AXIS[axis]}_cluster, new_cluster AS {axis}_cluster
        FROM tagged{step} JOIN ({best_clusters}) USING ({axis}_id)
        """
        ctes[f"blocks{step + 1}"] = _block_means_sql(f"tagged{step + 1}", shape)
    return ",".join(f"{name} AS MATERIALIZED ({query})" for name, query in ctes.items())


def _random_cluster_sql(axis: str, key: str, seed: int = 42) -> str:
    salt = "row" if axis == "user" else "col"
    return f"(('0x' || md5('{seed}:{salt}:' || {key})[:8])::BIGINT % 20)::INTEGER"


def _start_cluster_sql(axis_col: str, seed: int = 42) -> str:
    cases = " ".join(
        f"WHEN '{axis}' THEN {_random_cluster_sql(axis, 'id', seed)}"
        for axis in _OTHER_AXIS
    )
    return f"CASE {axis_col} {cases} END AS start_cluster"


def _attach_random_clusters_sql(ratings: str, seed: int = 42) -> str:
    clusters = ", ".join(
        f"{_random_cluster_sql(axis, f'{axis}_id', seed)} AS {axis}_cluster"
        for axis in _OTHER_AXIS
    )
    return f"SELECT user_id, item_id, score, {clusters} FROM ({ratings})"


DISTINCT_ENTITIES = " UNION ALL ".join(
    f"SELECT '{axis}' AS axis, {axis}_id AS id, count(*) AS n FROM ({_VALID_RATINGS}) GROUP BY id"
    for axis in _OTHER_AXIS
)

INIT_CLUSTERS = (
    f"SELECT axis, id, {_start_cluster_sql('axis')} FROM ({DISTINCT_ENTITIES})"
)

ATTACH_CLUSTERS = f"SELECT user_id, item_id, score, user_cluster, item_cluster FROM ({_CLUSTERED_RATINGS})"

BLOCK_MEANS = _block_means_sql(f"({_CLUSTERED_RATINGS})")

STREAM_BLOCK_MEANS = f"""
SELECT user_cluster, item_cluster, count(*) AS n, avg(score) AS mean,
       count(*) * var_pop(score) AS sq_error
FROM ({_CLUSTERED_RATINGS}) GROUP BY user_cluster, item_cluster
"""

CLUSTER_PROFILES = " UNION ALL ".join(f"""
    SELECT '{axis}' AS axis, {axis}_id AS id, {other_axis}_cluster AS other_cluster, count(*) AS n,
           sum(score) AS total, sum(score * score) AS total_sq
    FROM ({_CLUSTERED_RATINGS}) GROUP BY id, other_cluster
    """ for axis, other_axis in _OTHER_AXIS.items())


def _assignment_sql(axis: str) -> str:
    return f"""
    WITH errors AS ({_candidate_errors_sql(f"({_CLUSTERED_RATINGS})", f"({BLOCK_MEANS})", axis)})
    SELECT {axis}_id, best.n, candidate AS old_cluster, new_cluster, error AS old_error, new_error
    FROM ({_best_cluster_sql("FROM errors", axis)}) AS best
    JOIN errors USING ({axis}_id) JOIN {axis}_starts USING ({axis}_id)
    WHERE candidate = {axis}_cluster
    """


ASSIGN_USERS = _assignment_sql("user")
ASSIGN_ITEMS = _assignment_sql("item")

_MODEL_ROWS = """
SELECT 'user' AS kind, user_id AS id, user_cluster, NULL::INTEGER AS item_cluster, count(*) AS n,
       avg(score) AS mean
FROM tagged20 GROUP BY user_id, user_cluster
UNION ALL
SELECT 'item', item_id, NULL, item_cluster, count(*), avg(score)
FROM tagged20 GROUP BY item_id, item_cluster
UNION ALL
SELECT 'block', 20 * user_cluster + item_cluster, * FROM blocks20
"""

COCLUSTER_RESUME = f"WITH {_training_ctes()} {_MODEL_ROWS}"

COCLUSTER_FROM_FILES = f"""
WITH {_training_ctes(_attach_random_clusters_sql(READ_RATING_FILES))}
SELECT kind, id, {_start_cluster_sql("kind")}, * EXCLUDE (kind, id) FROM ({_MODEL_ROWS})
"""


def _fit_metrics_sql(step: int) -> str:
    return f"""
    SELECT coalesce(sum((score - mean) ^ 2), 0) AS sq_error, sqrt(avg((score - mean) ^ 2)) AS rmse
    FROM tagged{step} JOIN blocks{step} USING (user_cluster, item_cluster)
    """


def _trace_row_sql(step: int) -> str:
    columns = "user_id, user_cluster" if step % 2 else "item_id, item_cluster"
    return f"""
    SELECT {step} AS half_round,
           (SELECT count(*) FROM (SELECT {columns} FROM tagged{step}
                                  EXCEPT SELECT {columns} FROM tagged{max(step - 1, 0)}))
               AS n_moved,
           *, (SELECT count(*) FROM blocks{step} WHERE n = 0)::INTEGER AS empty_blocks
    FROM ({_fit_metrics_sql(step)})
    """


COCLUSTER_ERROR_TRACE = (
    f"WITH {_training_ctes()} {' UNION ALL '.join(map(_trace_row_sql, range(21)))}"
)


def _sweep_row_sql(shape: tuple[int, int]) -> str:
    remapped_ratings = f"""
    SELECT user_id, item_id, score, user_cluster % {shape[0]} AS user_cluster,
           item_cluster % {shape[1]} AS item_cluster
    FROM ({_CLUSTERED_RATINGS})
    """
    return f"""(
    WITH {_training_ctes(remapped_ratings, shape)}
    SELECT {shape[0]} AS user_clusters, {shape[1]} AS item_clusters, count(*) AS n,
           (SELECT rmse FROM ({_fit_metrics_sql(20)})) AS rmse,
           count(DISTINCT user_cluster)::INTEGER AS used_user_clusters,
           count(DISTINCT item_cluster)::INTEGER AS used_item_clusters
    FROM tagged20)
    """


COCLUSTER_SIZE_SWEEP = " UNION ALL ".join(
    map(_sweep_row_sql, [(2, 2), (5, 10), (10, 5), (20, 20)])
)


def _random_run_sql(run_no: int) -> str:
    return f"""(
    WITH {_training_ctes(_attach_random_clusters_sql(_VALID_RATINGS, 42 + run_no))}
    SELECT {run_no} AS run_no, kind AS axis, id, {_start_cluster_sql("kind", 42 + run_no)},
           coalesce(user_cluster, item_cluster) AS final_cluster,
           (SELECT rmse FROM ({_fit_metrics_sql(20)})) AS rmse
    FROM ({_MODEL_ROWS}) WHERE kind <> 'block')
    """


COCLUSTER_BEST_OF_STARTS = f"""
SELECT *, run_no = first_value(run_no) OVER (ORDER BY rmse, run_no) AS is_best
FROM ({" UNION ALL ".join(map(_random_run_sql, range(3)))})
"""

COCLUSTER_HOLDOUT_ERROR = f"""
WITH {_training_ctes(f"{_CLUSTERED_RATINGS} WHERE rated_at < TIMESTAMP '2024-11-01'")},
tests AS (
    SELECT score, mean, (SELECT avg(score) FROM tagged20) AS overall
    FROM ({_VALID_RATINGS})
    LEFT JOIN (SELECT DISTINCT user_id, user_cluster FROM tagged20) USING (user_id)
    LEFT JOIN (SELECT DISTINCT item_id, item_cluster FROM tagged20) USING (item_id)
    LEFT JOIN (FROM blocks20 WHERE n > 0) USING (user_cluster, item_cluster)
    WHERE rated_at >= TIMESTAMP '2024-11-01')
SELECT if(mean IS NULL, 'overall', 'block') AS basis, count(*) AS n_test,
       sqrt(avg((score - coalesce(mean, overall)) ^ 2)) AS rmse,
       sqrt(avg((score - overall) ^ 2)) AS baseline_rmse
FROM tests WHERE overall IS NOT NULL GROUP BY basis
"""


def _assign_unseen_sql(axis: str) -> str:
    other_axis = _OTHER_AXIS[axis]
    unseen_ratings = f"""(
    SELECT * FROM ({_VALID_RATINGS})
    JOIN (SELECT DISTINCT {other_axis}_id, {other_axis}_cluster FROM tagged20) USING ({other_axis}_id)
    WHERE {axis}_id NOT IN (SELECT {axis}_id FROM tagged20))
    """
    return f"""
    SELECT '{axis}' AS axis, {axis}_id AS id, n, new_cluster, new_error AS sq_error
    FROM ({_best_cluster_sql(_candidate_errors_sql(unseen_ratings, "blocks20", axis), axis)})
    """


COCLUSTER_PLACE_NEWCOMERS = f"WITH {_training_ctes()} {' UNION ALL '.join(map(_assign_unseen_sql, _OTHER_AXIS))}"

COCLUSTER_RECOMMEND = f"""
WITH {_training_ctes()}
SELECT user_id, (row_number() OVER best_first)::INTEGER AS place, item_id, mean AS predicted_score
FROM (SELECT DISTINCT user_id, user_cluster FROM tagged20)
JOIN (FROM blocks20 WHERE n > 0) USING (user_cluster)
JOIN (SELECT item_id, item_cluster, count(*) AS n_ratings FROM tagged20 GROUP BY 1, 2)
    USING (item_cluster)
ANTI JOIN tagged20 USING (user_id, item_id)
WINDOW best_first AS (PARTITION BY user_id ORDER BY mean DESC, n_ratings DESC, item_id)
QUALIFY place <= 10
"""
