"""Synthetic input tables that cover edge cases.

The household key is skewed: a third of the persons share one ``bag_id`` and a tenth have none. The data has nulls in
every column, an all-null column, duplicates, ties, extreme values, and strings that differ only in case or encoding.
"""

import random
from pathlib import Path

from tests.helpers import timestamp_at_hour, write_inputs

HOT_BAG_ID = 7

_CLASSES = ("lower", "middle", "upper")
_DIRTY_LABELS = ("LOWER", " upper", "unknown", "", "middle\n")
_EDGE_CASE_STRINGS = (
    "a",
    "A",
    "a ",
    "",
    "?",
    "\u00e9",
    "e\u0301",
    "\u00a0",
    "\uff5e",
    "\U0001f600",
    'x, "y"',
)
_PROBABILITY_LEVELS = (0.0, 0.125, 0.25, 0.25, 0.3, 0.4, 0.5, 0.5, 0.75, 1.0)


def _inject_nulls(rng: random.Random, record: dict, null_rate: float = 0.06) -> dict:
    return {
        name: None if rng.random() < null_rate else value
        for name, value in record.items()
    }


def _pick_bag_id(rng: random.Random, bag_ids: range) -> int | None:
    return rng.choices([HOT_BAG_ID, None, rng.choice(bag_ids)], weights=[36, 5, 59])[0]


def _make_person(rng: random.Random, bag_id: int | None) -> dict:
    class_index = (bag_id or 0) % 4 % 3
    hours = rng.choice([-1, 0, 20, 29, 35, 40, 41, 60])
    gain = rng.choice(
        [0.0] * 6
        + [-1.0, 750_000.0, float(rng.randrange(9_000)), float(rng.randrange(9_000))]
    )
    loss = rng.choice([0.0] * 6 + [-1.0, 1.0, float(rng.randrange(3_000))])
    record = {
        "bag_id": bag_id,
        "person_idx": rng.randrange(60 if bag_id == HOT_BAG_ID else 5),
        "bag_size": rng.choice([0, 2, 3, 3, 4, 5, 5, 40]),
        "interviewer_id": rng.choice(
            [700, 700, -3, 10**15, *rng.sample(range(800, 900), 3)]
        ),
        "processing_flag": rng.choice([0.1] * 40 + [2.0]),
        "survey_year": 1994,
        "currency_code": rng.choice(["USD"] * 9 + ["usd"]),
        "poverty_line_usd": None,
        "is_adult_flag": rng.randrange(2),
        "annual_hours_est": 52 * hours,
        "hours_per_week": hours,
        "education_num": 4 * class_index + rng.randrange(1, 9),
        "education_tier": rng.choice(["Primary", "Secondary", "Higher", "higher", ""]),
        "year_of_birth": rng.choice(
            [1820, 1938, 1939, 1964, 1965, 1999, *rng.sample(range(1920, 1980), 5)]
        ),
        "capital_gain": gain,
        "capital_loss": loss,
        "net_capital_asset": gain - loss,
        "capital_activity_flag": int(gain > 0 or loss > 0),
        "survey_duration_mins": rng.choice([2**31 - 1, -(2**31), *range(10, 70)]),
        "occupation": rng.choice(
            [*_EDGE_CASE_STRINGS, f"write-in {rng.random()}" * rng.randrange(1, 99)]
        ),
        "native_country": rng.choice(["home"] * 30 + list(_EDGE_CASE_STRINGS)),
        **{
            name: rng.choice(_EDGE_CASE_STRINGS)
            for name in ("education", "workclass", "race", "relationship")
        },
        "marital_status": rng.choice(
            [*_EDGE_CASE_STRINGS[:3] * 30, f"rare {rng.randrange(9)}"]
        ),
        **{
            name: rng.choice(_EDGE_CASE_STRINGS[:2])
            for name in ("sex", "interview_mode")
        },
        "label": rng.choice([_CLASSES[class_index]] * 30 + [*_CLASSES, *_DIRTY_LABELS]),
    }
    return _inject_nulls(rng, record)


def _make_persons(rng: random.Random, count: int, bag_ids: range) -> list[dict]:
    persons = [_make_person(rng, _pick_bag_id(rng, bag_ids)) for _ in range(count)]
    persons += rng.sample(persons, 15) + [
        {"bag_id": -5},
        {"bag_id": 2**62, "label": "upper"},
        {},
    ]
    row_ids = rng.sample(range(-50, 5_000), len(persons))
    return [{**person, "row_id": row_id} for person, row_id in zip(persons, row_ids)]


def _make_feed(rng: random.Random) -> list[dict]:
    messages = []
    for message_id in range(400):
        recorded_hour = rng.randrange(0, 120, 12)
        messages.append(
            {
                **_make_person(
                    rng,
                    rng.choice(
                        [
                            _pick_bag_id(rng, range(80, 150)),
                            rng.randrange(110, 150),
                            999,
                        ]
                    ),
                ),
                "message_id": message_id,
                "recorded_at": (
                    None if rng.random() < 0.1 else timestamp_at_hour(recorded_hour)
                ),
                "received_at": timestamp_at_hour(
                    recorded_hour + rng.choice([0.5, 24, 24.0001, 200])
                ),
            }
        )
    messages += rng.sample(messages, 20) + [messages[0]] * 200
    return rng.sample(messages, len(messages))


def _make_scored_record(
    rng: random.Random, person: dict, *probability_columns: str
) -> dict:
    base_fields = {
        "bag_id": person.get("bag_id"),
        "fold": rng.randrange(5),
        "y_true": rng.choice([0, 0, 1, 1, 2, 2, 7]),
    }
    scores = {name: rng.choice(_PROBABILITY_LEVELS) for name in probability_columns}
    return {"row_id": person["row_id"], **_inject_nulls(rng, base_fields | scores)}


def _make_model_log(rng: random.Random, persons: list[dict]) -> list[dict]:
    return [
        {**_make_scored_record(rng, person, "p0", "p1", "p2"), "model": model}
        for model in ("boosted", "forest", "linear", "Boosted ")
        for person in [*rng.sample(persons, len(persons) * 2 // 3), {"row_id": 10**9}]
    ]


def write(folder: Path) -> str:
    rng = random.Random(1)
    train = _make_persons(rng, 600, range(120))
    test = _make_persons(rng, 150, range(100, 140))
    single_row_model_scores = [
        {
            "row_id": train[0]["row_id"],
            "model": "once",
            "fold": 0,
            "y_true": 1,
            "p0": 1.0,
            "p1": 0.0,
            "p2": 0.0,
        },
        {"row_id": train[1]["row_id"], "model": "never"},
    ]
    test_scores = _make_model_log(rng, test)
    return write_inputs(
        folder,
        survey_train=train,
        survey_test=test,
        survey_feed=_make_feed(rng),
        submission_template=[
            {"bag_id": bag_id, "label": bag_id % 3}
            for bag_id in (HOT_BAG_ID, *range(105, 145))
        ],
        holdout_scores=_make_model_log(rng, train) + single_row_model_scores,
        stage_scores=[
            _make_scored_record(rng, person, "p_lower", "p_upper")
            for person in train[::2]
        ],
        test_scores=test_scores + rng.sample(test_scores, 60),
    )
