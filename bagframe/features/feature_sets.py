"""Declarative feature set definitions, all fitted and applied by ``preprocessing``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from bagframe.domain import (
    CAPITAL_COLUMNS,
    EDUCATION_TIERS,
    LOW_CARDINALITY_COLUMNS,
    HIGH_CARDINALITY_COLUMNS,
    NOISE_COLUMNS,
    PERSON_KEY,
)
from bagframe.features.households import (
    CAPITAL_MEASURES,
    DISTINCT_COUNT_COLUMNS,
    MODE_COLUMNS,
    statistic_names,
)
from bagframe.features.members import (
    CONTEXT_FORMULAS,
    HARDSHIP_FORMULAS,
    INTERACTION_FORMULAS,
    PERSON_FORMULAS,
    is_flag,
)
from bagframe.operators.encoding import encoded_name
from bagframe.sources.schemas import PERSON_FIELDS


@dataclass(frozen=True)
class FeatureSet:
    """Specification of a model's input features. Transformations are applied in field order."""

    name: str
    per_household: bool = False
    dropped: Sequence[str] = ()
    unchanged: Sequence[str] = ()
    household_statistics: Mapping[str, str] = field(default_factory=dict)
    ordinal: Mapping[str, Sequence[str]] = field(default_factory=dict)
    coded: Sequence[str] = ()
    target_encoded: Sequence[str] = ()
    formulas: Mapping[str, str] = field(default_factory=dict)
    capped: Sequence[str] = ()
    targets: Sequence[str] = ("y",)

    @property
    def row_key(self) -> str:
        return "bag_id" if self.per_household else "row_id"

    @property
    def id_columns(self) -> list[str]:
        return ["bag_id"] if self.per_household else ["row_id", "bag_id"]

    @property
    def inputs(self) -> list[str]:
        """The source columns required to build the features, excluding ID columns."""
        return [
            name for name in PERSON_FIELDS if name not in (*PERSON_KEY, *self.dropped)
        ]

    @property
    def features(self) -> list[str]:
        """The sorted feature names, excluding ID columns."""
        feature_names = {
            *self.unchanged,
            *self.household_statistics,
            *self.ordinal,
            *self.coded,
            *self.formulas,
        }
        return sorted(
            feature_names - set(self.target_encoded)
            | set(map(encoded_name, self.target_encoded))
        )

    @property
    def flags(self) -> list[str]:
        """The names of the binary (0/1) features."""
        return [name for name, formula in self.formulas.items() if is_flag(formula)]


def _identity_mapping(*statistics: str) -> dict[str, str]:
    return {name: name for name in statistics}


# Long-tailed capital features at the person and household level.
PERSON_CAPITAL_FEATURES = (
    *CAPITAL_COLUMNS,
    "net_capital_clean",
    "capital_ratio",
    "capital_per_hour",
)
HOUSEHOLD_CAPITAL_FEATURES = statistic_names(CAPITAL_MEASURES, ("max", "mean"))

HOUSEHOLD_BASE_FEATURES = (
    *statistic_names(("education", "hours"), ("mean", "std", "range")),
    "bag_age_range",
    *HOUSEHOLD_CAPITAL_FEATURES,
    "bag_duration_mean",
    *DISTINCT_COUNT_COLUMNS,
    "bag_has_capital_activity",
)

# Household ratios designed to separate the lower class from the middle class.
TARGETED_FEATURES = (
    "bag_low_ed_ratio",
    "bag_full_time_ratio",
    "bag_capital_activity_ratio",
    "bag_zero_capital_ratio",
    "bag_dependency_ratio",
    "bag_education_vs_below",
)

# Only the encoded person-level categorical columns.
CATEGORIES_ONLY = FeatureSet(
    name="categories",
    dropped=NOISE_COLUMNS,
    ordinal={"education_tier": EDUCATION_TIERS},
    coded=LOW_CARDINALITY_COLUMNS,
    target_encoded=HIGH_CARDINALITY_COLUMNS,
)

# 54 features per person. Models trained on this set expect two extra aliases of the declared household size,
# and expect ``bag_age_mean`` to hold the household's mean birth year.
PERSON_V1 = replace(
    CATEGORIES_ONLY,
    name="v1",
    unchanged=(
        "bag_size",
        "interviewer_id",
        "hours_per_week",
        "education_num",
        "year_of_birth",
        *CAPITAL_COLUMNS,
        "capital_activity_flag",
        "survey_duration_mins",
    ),
    household_statistics={
        **_identity_mapping(*HOUSEHOLD_BASE_FEATURES),
        "bag_age_mean": "bag_birth_year_mean",
        "bag_member_count": "bag_size",
        "bag_size_bag": "bag_size",
    },
    formulas=PERSON_FORMULAS,
    capped=(*PERSON_CAPITAL_FEATURES, *HOUSEHOLD_CAPITAL_FEATURES),
)

# 80 features per person: adds household composition, hardship indicators and household context features.
PERSON_V2 = replace(
    PERSON_V1,
    name="v2",
    household_statistics={
        **PERSON_V1.household_statistics,
        **_identity_mapping(
            "bag_capital_gain_std", "bag_capital_loss_std", "bag_capital_activity_ratio"
        ),
        **_identity_mapping(
            "bag_high_ed_ratio",
            "bag_low_ed_ratio",
            "bag_full_time_ratio",
            "bag_unemployed_ratio",
        ),
        **_identity_mapping("bag_young_ratio", "bag_senior_ratio"),
    },
    formulas=PERSON_FORMULAS
    | HARDSHIP_FORMULAS
    | INTERACTION_FORMULAS
    | CONTEXT_FORMULAS,
    capped=(*PERSON_V1.capped, "capital_vs_bag", "capital_dominance"),
    targets=("y", "weight"),
)

# 60 features per person: adds only the targeted ratios to v1, to reduce the risk of overfitting.
PERSON_TARGETED = replace(
    PERSON_V1,
    name="targeted",
    household_statistics={
        **PERSON_V1.household_statistics,
        **_identity_mapping(*TARGETED_FEATURES),
    },
)

# Union of the three person feature sets, for preprocessing them together. Shared features have identical definitions.
ALL_PERSON_FEATURES = replace(
    PERSON_V2,
    name="all",
    household_statistics={
        **PERSON_V2.household_statistics,
        **_identity_mapping(*TARGETED_FEATURES),
    },
)

# 42 features per household.
HOUSEHOLD_V3 = FeatureSet(
    name="v3",
    per_household=True,
    dropped=(*NOISE_COLUMNS, "interviewer_id"),
    household_statistics=_identity_mapping(
        "bag_size",
        "bag_age_mean",
        "bag_age_std",
        *HOUSEHOLD_BASE_FEATURES,
        *TARGETED_FEATURES,
        *MODE_COLUMNS,
    ),
    target_encoded=tuple(MODE_COLUMNS),
    formulas={f"log_{name}": f"log1p({name})" for name in HOUSEHOLD_CAPITAL_FEATURES},
)

_SINGLE_RECORD_INPUTS = (
    "bag_id",
    "year_of_birth",
    "hours_per_week",
    "education_num",
    "capital_gain",
    "capital_loss",
    *HIGH_CARDINALITY_COLUMNS,
)

# Features that can be computed from a single record, before the rest of its household has arrived.
SINGLE_RECORD = FeatureSet(
    name="single_record",
    dropped=tuple(name for name in PERSON_FIELDS if name not in _SINGLE_RECORD_INPUTS),
    unchanged=("capital_gain",),
    target_encoded=HIGH_CARDINALITY_COLUMNS,
    formulas={
        name: PERSON_FORMULAS[name]
        for name in (
            "age",
            "works_full_time",
            "capital_ratio",
            "capital_per_hour",
            "log_capital_gain",
        )
    },
    capped=("capital_gain", "capital_ratio", "capital_per_hour"),
)

FEATURE_SETS = {
    feature_set.name: feature_set
    for feature_set in (
        CATEGORIES_ONLY,
        PERSON_V1,
        PERSON_V2,
        PERSON_TARGETED,
        HOUSEHOLD_V3,
        SINGLE_RECORD,
    )
}
