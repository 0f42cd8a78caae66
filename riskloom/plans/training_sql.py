"""DuckDB SQL reference queries for the ``training`` plans that do not depend on random sampling or model fitting."""

from riskloom.plans.inputs_sql import (
    FEATURE_VALUES,
    SUBMISSIONS,
    TRAINING_ROWS,
    rounded,
)


def _training_statistic(aggregate: str, expr: str) -> str:
    return f"(SELECT {aggregate}({expr}) FROM {TRAINING_ROWS})"


_IMPUTED_COLUMNS = (
    f"coalesce({expr}, {_training_statistic('avg', expr)}) AS {name}"
    for name, expr in FEATURE_VALUES.items()
)
_SCALED_COLUMNS = (
    f"({expr} - {_training_statistic('avg', expr)}) / coalesce(nullif({_training_statistic('stddev_pop', expr)}, 0), 1) AS {name}"
    for name, expr in FEATURE_VALUES.items()
)

SPLIT_SUMMARY = f"""
    SELECT data_split, sum(n)::BIGINT AS n_rows, sum(n * default_18m)::BIGINT AS n_defaults,
           {rounded("n_defaults / n_rows", 3)} AS default_rate
    FROM (UNPIVOT (SELECT default_18m, (3 * count(*) + 5) // 10 AS test, count(*) - test AS train
                   FROM {TRAINING_ROWS} GROUP BY default_18m)
          ON train, test INTO NAME data_split VALUE n)
    WHERE n > 0 GROUP BY data_split"""

IMPUTE_MEAN = f"SELECT submission_id, {', '.join(_IMPUTED_COLUMNS)} FROM {SUBMISSIONS}"

STANDARD_SCALE = (
    f"SELECT submission_id, {', '.join(_SCALED_COLUMNS)} FROM {SUBMISSIONS}"
)
