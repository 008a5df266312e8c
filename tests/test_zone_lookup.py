"""Test coordinate lookup by postal prefix against a synthetic zone table."""

import pytest
from pyspark.sql.functions import col

from bidlane.functions.geometry import zone_code
from bidlane.operators.geography import with_coordinates
from bidlane.sources.scratch import materialize, create_small_dataframe

PREFIXES = [
    "007",
    "07",
    "7",
    " 7 ",
    "0007",
    "70",
    "070",
    "700",
    "0",
    "00",
    "",
    "7\n",
    "\t7",
    "K1A",
    "12",
    "967",
    None,
]
ZONES = {
    "007": 1.0,
    "070": 2.0,
    "700": 3.0,
    "000": 4.0,
    "12": 5.0,
    "K1A": 6.0,
    " 7 ": 7.0,
    "967": 8.0,
    None: 9.0,
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_prefix_variants_resolve_to_zones_without_per_row_regex(spark, capsys, how):
    zone_rows = [(zone, x, -x, zone != "967") for zone, x in ZONES.items()]
    zones_df = create_small_dataframe(
        spark, zone_rows, "zip3 string, x double, y double, continental boolean"
    )
    lanes = [(prefix, "7") for prefix in PREFIXES]
    lanes_df = materialize(
        create_small_dataframe(
            spark, lanes, "origin_zip string, destination_zip string"
        )
    )
    zone_codes = lanes_df.select("origin_zip", zone_code(col("origin_zip"))).collect()
    expected = [
        (prefix, zone, None if zone in (None, "967") else ZONES.get(zone))
        for prefix, zone in zone_codes
    ]
    geocoded_df = with_coordinates(lanes_df, zones_df, how)
    actual = map(
        tuple, geocoded_df.select("origin_zip", "origin_zone", "origin_x").collect()
    )
    assert sorted(actual, key=repr) == sorted(
        (row for row in expected if row[2] or how == "left"), key=repr
    )
    geocoded_df.select("origin_x").explain()
    assert "RLIKE(trim(origin_zip" not in capsys.readouterr().out
