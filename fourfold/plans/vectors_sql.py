"""DuckDB SQL equivalents of ``fourfold.plans.vectors``. Training is unrolled, one CTE per epoch."""

from fourfold.plans.corpus_sql import CORPUS_CTES

_INITIAL_STATE_CTES = f"""
{CORPUS_CTES},
known_cells AS MATERIALIZED (
    SELECT main_word, context_word, x, weight FROM frequent_cells
    WHERE main_word IN (SELECT word FROM vector_starts)
      AND context_word IN (SELECT word FROM vector_starts)),
mirrored_cells AS MATERIALIZED (
    SELECT * FROM known_cells
    UNION ALL
    SELECT context_word, main_word, x, weight FROM known_cells WHERE main_word <> context_word),
state0 AS MATERIALIZED (
    SELECT word, role, unnest(range(51))::INTEGER AS dim, unnest(params) AS value,
           1::DOUBLE AS grad_sq
    FROM (SELECT word, 'main' AS role, list_append(main_vec, main_bias) AS params FROM vector_starts
          UNION ALL
          SELECT word, 'context', list_append(context_vec, context_bias) FROM vector_starts))
"""


def _residuals_sql(cells_cte: str, state_cte: str) -> str:
    vectors_sql = f"""
    SELECT word, role, list(value ORDER BY dim) FILTER (dim < 50) AS vec,
           max(value) FILTER (dim = 50) AS bias
    FROM {state_cte} GROUP BY word, role
    """
    return f"""
    SELECT {cells_cte}.*, m.vec AS main_vec, c.vec AS context_vec,
           list_dot_product(m.vec, c.vec) + m.bias + c.bias - ln(x) AS residual
    FROM {cells_cte}
    JOIN ({vectors_sql}) AS m ON m.word = main_word AND m.role = 'main'
    JOIN ({vectors_sql}) AS c ON c.word = context_word AND c.role = 'context'
    """


def _gradients_sql(cells_cte: str, state_cte: str) -> str:
    return f"""
    SELECT word, role, dim, count(*) AS n_cells, sum(g) AS grad_sum, sum(g * g) AS grad_sq_sum
    FROM (SELECT word, role, unnest(range(51))::INTEGER AS dim,
                 pull * unnest(list_append(partner, 1)) AS g
          FROM (SELECT unnest([main_word, context_word]) AS word,
                       unnest(['main', 'context']) AS role,
                       unnest([context_vec, main_vec]) AS partner, weight * residual AS pull
                FROM ({_residuals_sql(cells_cte, state_cte)})))
    GROUP BY word, role, dim
    """


def _training_ctes(cells_cte: str) -> str:
    """Build the CTEs ``state0`` to ``state15``: the initial state and the state after each epoch."""
    epoch_ctes = (f"""
        state{epoch + 1} AS MATERIALIZED (
            SELECT word, role, dim, value - 0.05 * g / sqrt(grad_sq + g * g) AS value,
                   grad_sq + g * g AS grad_sq
            FROM (SELECT state{epoch}.*, coalesce(grad_sum, 0) AS g FROM state{epoch}
                  LEFT JOIN ({_gradients_sql(cells_cte, f"state{epoch}")}) USING (word, role, dim)))
        """ for epoch in range(15))
    return ",".join([_INITIAL_STATE_CTES, *epoch_ctes])


def _trace_row_sql(epoch: int) -> str:
    return f"""
    SELECT {epoch} AS epoch, count(*) AS n_cells,
           coalesce(sum(weight * residual ^ 2), 0) AS total_cost,
           avg(weight * residual ^ 2) AS mean_cost
    FROM ({_residuals_sql("known_cells", f"state{epoch}")})
    """


CELL_LOSSES = f"""
WITH {_INITIAL_STATE_CTES}
SELECT main_word, context_word, x, weight, residual, weight * residual ^ 2 AS cost
FROM ({_residuals_sql("known_cells", "state0")})
"""

WORD_GRADIENTS = f"WITH {_INITIAL_STATE_CTES} {_gradients_sql('known_cells', 'state0')}"

VECTOR_STEP_LAGGED = f"""
WITH {_INITIAL_STATE_CTES}
SELECT word, role, dim, value - 0.05 * coalesce(grad_sum, 0) / sqrt(grad_sq) AS value,
       grad_sq + coalesce(grad_sq_sum, 0) AS grad_sq
FROM state0 LEFT JOIN ({_gradients_sql("known_cells", "state0")}) USING (word, role, dim)
"""

WORD_VECTORS_RESUME = f"WITH {_training_ctes('known_cells')} SELECT * FROM state15"

WORD_VECTORS_SYMMETRIC = (
    f"WITH {_training_ctes('mirrored_cells')} SELECT * FROM state15"
)

WORD_VECTORS_LOSS_TRACE = f"""
WITH {_training_ctes("known_cells")} {" UNION ALL ".join(map(_trace_row_sql, range(16)))}
"""

WORD_NEIGHBOURS = f"""
WITH {_training_ctes("known_cells")},
summed AS MATERIALIZED (
    SELECT word, list(value ORDER BY dim) AS vec
    FROM (SELECT word, dim, sum(value) AS value FROM state15 WHERE dim < 50 GROUP BY word, dim)
    WHERE word IN (SELECT unnest([main_word, context_word]) FROM known_cells)
    GROUP BY word HAVING bool_or(value <> 0))
SELECT word, row_number() OVER (PARTITION BY word ORDER BY similarity DESC, neighbour)::INTEGER
       AS place, neighbour, similarity
FROM (SELECT a.word, b.word AS neighbour, list_cosine_similarity(a.vec, b.vec) AS similarity
      FROM summed AS a JOIN summed AS b ON a.word <> b.word)
QUALIFY place <= 10
"""
