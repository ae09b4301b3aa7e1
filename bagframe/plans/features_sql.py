"""What the feature jobs return. Only the lists of feature names are shared with the code."""

from collections.abc import Sequence

from bagframe.features.feature_sets import (
    CATEGORIES_ONLY,
    HOUSEHOLD_V3,
    PERSON_TARGETED,
    PERSON_V1,
    PERSON_V2,
)
from bagframe.plans.common_sql import (
    CAPITAL_COLUMNS,
    BOTH_SPLITS,
    LOW_CARDINALITY_COLUMNS,
    HIGH_CARDINALITY_COLUMNS,
    LATEST_MESSAGES,
    CAPITAL_RATIOS,
    LABEL_INDEX,
    render_each,
    log1p,
    unpivot_sql,
)
from bagframe.plans.encodings_sql import (
    CLIP_TEMPLATE,
    IMPUTE_TEMPLATE,
    TARGET_ENCODING_TABLE,
)
from bagframe.plans.households_sql import (
    CAPITAL_MEASURES,
    MODE_COLUMNS,
    bag_composition_sql,
    bag_modes_sql,
    bag_statistics_sql,
)
from bagframe.plans.weights_sql import SAMPLE_WEIGHT_VARIANTS

_BAG_CAPITAL_COLUMNS = [
    f"bag_{measure}_{summary}"
    for measure in CAPITAL_MEASURES
    for summary in ("max", "mean")
]
_CAPPED_COLUMNS_V1 = (
    *CAPITAL_COLUMNS,
    "net_capital_clean",
    "capital_ratio",
    "capital_per_hour",
    *_BAG_CAPITAL_COLUMNS,
)

_TRAIN_SPLIT = "SELECT 'train' AS split, * FROM survey_train"

_CATEGORY_CODES = f"""
SELECT feature, value AS category, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code
FROM ({unpivot_sql("survey_train", LOW_CARDINALITY_COLUMNS, "VARCHAR")}) WHERE value IS NOT NULL GROUP BY feature, value
"""

_TARGET_ENCODING_TEMPLATE = """
    coalesce(
        CASE WHEN {0} IS NOT NULL THEN
            (count(*) FILTER (split = 'train') OVER (PARTITION BY {0}) * avg(y) OVER (PARTITION BY {0})
             + 10 * avg(y) OVER ()) / (count(*) FILTER (split = 'train') OVER (PARTITION BY {0}) + 10) END,
        CASE WHEN split = 'test' THEN avg(y) OVER () END) AS {0}_target_enc
"""


def _person_feature_ctes(splits: str) -> str:
    """Common table expressions with every person feature: ``derived`` before capping, and ``capped``."""
    code = "coalesce((SELECT code FROM codes WHERE feature = '{0}' AND category = persons.{0}), -1) AS {0}"
    return f"""
    persons AS (SELECT *, CASE WHEN split = 'train' THEN {LABEL_INDEX} END AS y FROM ({splits})),
    codes AS ({_CATEGORY_CODES}),
    households AS (
        SELECT * EXCLUDE (bag_size) REPLACE (1994 - bag_age_mean AS bag_age_mean),
               bag_size AS bag_member_count, bag_size AS bag_size_bag
        FROM ({bag_statistics_sql("persons", "split, bag_id")})
        JOIN ({bag_composition_sql("persons", "split, bag_id")}) USING (split, bag_id, n_rows)
    ),
    encoded AS (SELECT * REPLACE ({render_each(code, LOW_CARDINALITY_COLUMNS)}), {render_each(_TARGET_ENCODING_TEMPLATE, HIGH_CARDINALITY_COLUMNS)} FROM persons),
    derived AS (
        SELECT * REPLACE (CASE education_tier WHEN 'Primary' THEN 0 WHEN 'Secondary' THEN 1 WHEN 'Higher' THEN 2 END
                          AS education_tier),
               1994 - year_of_birth::DOUBLE AS age, age * age AS age_squared, age * education_num AS age_x_education,
               capital_gain - capital_loss AS net_capital_clean, {CAPITAL_RATIOS},
               if(capital_gain > 0, 1, 0) AS has_capital_gain, if(capital_loss > 0, 1, 0) AS has_capital_loss,
               if(hours_per_week >= 35, 1, 0) AS works_full_time, if(hours_per_week > 40, 1, 0) AS works_overtime,
               {render_each(log1p("{0}") + " AS log_{0}", CAPITAL_COLUMNS)},
               if(education_num < 9 AND hours_per_week < 30, 1, 0) AS low_ed_low_hours,
               if(education_num < 9 AND has_capital_gain = 0, 1, 0) AS no_capital_low_ed,
               if(education_num < 9 AND age < 30, 1, 0) AS young_low_ed,
               hours_per_week / nullif(education_num::DOUBLE + 1, 0) AS hours_per_ed,
               if(net_capital_clean < 0, 1, 0) AS negative_net_capital,
               has_capital_gain * has_capital_loss AS capital_both,
               {render_each("education_num * {0}_target_enc AS education_x_{0}", ("workclass", "occupation"))},
               education_num - bag_education_mean AS education_vs_bag,
               education_vs_bag - bag_education_std AS education_vs_bag_max,
               capital_gain - bag_capital_gain_mean AS capital_vs_bag,
               if(capital_gain >= bag_capital_gain_max, 1, 0) AS is_primary_earner,
               bag_capital_gain_max / nullif(bag_capital_gain_mean + 1, 0) AS capital_dominance,
               bag_capital_gain_std / nullif(bag_capital_gain_mean + 1, 0) AS capital_cv,
               bag_capital_gain_mean / nullif(bag_member_count, 0) AS capital_per_capita,
               bag_hours_std / nullif(bag_hours_mean + 1, 0) AS hours_inequality,
               bag_member_count / nullif(bag_full_time_ratio * bag_member_count + 1, 0) AS dependency_ratio
        FROM encoded LEFT JOIN households USING (split, bag_id)
    ),
    capped AS (SELECT * REPLACE ({render_each(CLIP_TEMPLATE, (*_CAPPED_COLUMNS_V1, "capital_vs_bag", "capital_dominance"))}) FROM derived)
    """


def _person_features_sql(
    features: Sequence[str], splits: str = BOTH_SPLITS, ids: str = "row_id, bag_id, y"
) -> str:
    return f"WITH {_person_feature_ctes(splits)} SELECT split, {ids}, {render_each(IMPUTE_TEMPLATE, features)} FROM capped"


_DERIVED_FEATURES = sorted(
    set(PERSON_V2.formulas) - {"education_x_workclass", "education_x_occupation"}
)
PERSON_FEATURES = f"""
WITH {_person_feature_ctes(_TRAIN_SPLIT)} SELECT row_id, bag_id, {render_each("{0}::DOUBLE AS {0}", _DERIVED_FEATURES)} FROM derived
"""

_ENCODED_SELECT_LIST = ", ".join(
    (
        f"coalesce({name}, avg(y) OVER ()) AS {name}"
        if name.endswith("_target_enc")
        else f"{name}::DOUBLE AS {name}"
    )
    for name in CATEGORIES_ONLY.features
)
ENCODE_CATEGORIES = f"WITH {_person_feature_ctes(BOTH_SPLITS)} SELECT split, row_id, bag_id, y, {_ENCODED_SELECT_LIST} FROM derived"

PREPARE_FEATURES_V1 = _person_features_sql(PERSON_V1.features)
PREPARE_FEATURES_TARGETED = _person_features_sql(PERSON_TARGETED.features)

PREPARE_FEATURES_V2 = f"""
SELECT split, row_id, bag_id, y, weight, {", ".join(PERSON_V2.features)}
FROM ({_person_features_sql(PERSON_V2.features)})
LEFT JOIN (SELECT 'train' AS split, row_id, class_signal AS weight FROM ({SAMPLE_WEIGHT_VARIANTS}))
    USING (split, row_id)
"""

PREPARE_FEATURES_V3 = f"""
WITH persons AS ({BOTH_SPLITS}),
households AS (
    FROM (SELECT split, bag_id, arg_min({LABEL_INDEX}, row_id) AS y FROM persons GROUP BY ALL)
    JOIN ({bag_statistics_sql("persons", "split, bag_id")}) USING (split, bag_id)
    JOIN ({bag_composition_sql("persons", "split, bag_id")}) USING (split, bag_id, n_rows)
    JOIN ({bag_modes_sql("persons", "split, bag_id")}) USING (split, bag_id)
), derived AS (
    SELECT *, {render_each(_TARGET_ENCODING_TEMPLATE, [f"bag_mode_{column}" for column in MODE_COLUMNS])},
           {render_each(log1p("{0}") + " AS log_{0}", _BAG_CAPITAL_COLUMNS)}
    FROM households
)
SELECT split, bag_id, y, {render_each(IMPUTE_TEMPLATE, HOUSEHOLD_V3.features)} FROM derived
"""

SAVE_FITTED_ARTIFACTS = f"""
WITH {_person_feature_ctes(_TRAIN_SPLIT)}
SELECT 'code' AS kind, feature, category, code::DOUBLE AS value FROM codes
UNION ALL SELECT 'ordinal', 'label', unnest(['lower', 'middle', 'upper']), unnest([0, 1, 2])
UNION ALL SELECT 'ordinal', 'education_tier', unnest(['Primary', 'Secondary', 'Higher']), unnest([0, 1, 2])
UNION ALL SELECT 'target', feature, category, encoding FROM ({TARGET_ENCODING_TABLE}) WHERE feature IN {HIGH_CARDINALITY_COLUMNS}
UNION ALL SELECT 'default', unnest({list(HIGH_CARDINALITY_COLUMNS)}), '', avg(y) FROM persons
{render_each("UNION ALL SELECT 'cap', '{0}', '', quantile_cont({0}, 0.995) FROM derived", _CAPPED_COLUMNS_V1, " ")}
{render_each("UNION ALL SELECT 'median', '{0}', '', coalesce(median({0}::DOUBLE), 0) FROM capped", PERSON_V1.features, " ")}
"""

_TRAIN_AND_NEW_HOUSEHOLDS = f"""
SELECT 'train' AS split, * FROM survey_train UNION ALL BY NAME
SELECT 'test' AS split, message_id AS row_id, * FROM ({LATEST_MESSAGES}) ANTI JOIN survey_train USING (bag_id)
"""
APPLY_SAVED_ARTIFACTS = f"""
SELECT * EXCLUDE (split)
FROM ({_person_features_sql(PERSON_V1.features, _TRAIN_AND_NEW_HOUSEHOLDS, "bag_id, person_idx, message_id")})
WHERE split = 'test'
"""


def _mutual_information_sql(condition: str) -> str:
    return f"""
    SELECT feature, greatest(0, sum(p * ln(p / (p_bin * p_class)))) AS information
    FROM (SELECT *, sum(p) OVER (PARTITION BY feature, bin) AS p_bin, sum(p) OVER (PARTITION BY feature, y) AS p_class
          FROM (SELECT feature, bin, y, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS p
                FROM binned WHERE {condition} GROUP BY feature, bin, y))
    GROUP BY feature
    """


MUTUAL_INFORMATION_RANKING = f"""
WITH train AS MATERIALIZED (FROM ({_person_features_sql(PERSON_V2.features)}) WHERE y IS NOT NULL),
v AS (SELECT feature, value, y FROM train UNPIVOT (value FOR feature IN ({", ".join(PERSON_V2.features)}))),
binned AS (
    SELECT feature, y, [if(abs(value - decile) <= 1e-6, 0, sign(value - decile)) FOR decile IN deciles] AS bin
    FROM v JOIN (SELECT feature, quantile_cont(value, {[step / 10 for step in range(1, 10)]}) AS deciles
                 FROM v GROUP BY feature) USING (feature)
)
SELECT feature, coalesce(overall.information, 0) AS mi, coalesce(boundary.information, 0) AS mi_lower_middle,
       row_number() OVER (ORDER BY round(mi, 9) DESC, feature)::INT AS mi_rank, mi_rank <= 60 AS selected
FROM unnest({PERSON_V2.features}) AS names(feature)
LEFT JOIN ({_mutual_information_sql("true")}) AS overall USING (feature)
LEFT JOIN ({_mutual_information_sql("y < 2")}) AS boundary USING (feature)
"""
