"""Modes and distinct counts on large tables, where string columns are dictionary-encoded before the shuffle."""

from bagframe.features.households import FREQUENCY_COLUMNS, aggregate_households
from bagframe.operators.packed_texts import PackedTexts
from bagframe.sources.tables import read_train
from tests.helpers import overridden, get_physical_plan

PACKED_TEXT_CONF = {"spark.bagframe.plainTextRows": "0"}


def test_packed_aggregation_avoids_collecting_strings_and_matches_unpacked_result(
    spark, awkward_dir, either_size
):
    persons = read_train(spark, awkward_dir)
    plain_df = aggregate_households(persons, list(FREQUENCY_COLUMNS))
    with overridden(spark, PACKED_TEXT_CONF):
        packed_df = aggregate_households(persons, list(FREQUENCY_COLUMNS))
    collect_list_args = [
        line.partition("collect_list(")[2].partition(")")[0]
        for line in get_physical_plan(packed_df).splitlines()
    ]
    assert any(collect_list_args) and not any(
        "occupation" in args for args in collect_list_args
    )
    assert (
        packed_df.schema == plain_df.schema
        and packed_df.sort("bag_id").collect() == plain_df.sort("bag_id").collect()
    )


def test_packing_round_trips_exactly_and_skips_columns_that_do_not_fit(spark):
    # Synthetic edge cases: quotes, a backslash, and an invalid UTF-8 byte.
    edge_case_expr = (
        "array(null, '', ' ', 'é', string(X'27225C'), string(X'FF'))[id % 6] as odd"
    )
    wide_exprs = [f"string((id + {shift}) % 255) as wide_{shift}" for shift in range(8)]
    df = spark.range(300).selectExpr(
        edge_case_expr, "string(id) as many", "string(null) as absent", *wide_exprs
    )
    packer = PackedTexts.of(df)
    assert list(packer.columns) == ["odd", *(f"wide_{shift}" for shift in range(7))]
    round_trip_condition = " and ".join(
        f"{name} <=> {packer.unpacked(name, 'number')}" for name in packer.columns
    )
    assert (
        df.selectExpr("*", f"{packer.packed()} as number")
        .filter(round_trip_condition)
        .count()
        == 300
    )
