"""What counts as one JSON object. The records are made up for these tests."""

from __future__ import annotations

import pytest

from encore.functions.parse import is_one_object, raw_fields


@pytest.mark.parametrize(
    ("body", "good"),
    [
        ('{"song_id": "S1"}', True),
        ('{"song_id": "S1"}\n', True),
        ('\t{"song_id": "S1"} \r\n', True),
        ("{'song_id': 'S1'}", False),
        ('{"song_id": "S1"', False),
        ('{"song_id": "S1"} {"song_id": "S2"}', False),
        ('{"song_id": "S1"} ] junk }', False),
        ('{"song_id": "S1"} } junk }', False),
        ('{"song_id": "S1"}, {"song_id": "S2"}', False),
        ('{}', True),
        ("null", False),
        ('["S1"]', False),
        ('[{"song_id": "S1"}]', False),
        ('"S1"', False),
    ],
)
def test_one_object(spark, body, good):
    row = spark.createDataFrame([(body,)], "body string")
    parsed = raw_fields(row.body, ["song_id"])
    assert row.select(is_one_object(parsed).alias("good"), parsed["record"]["song_id"].alias("id")).first().good is good
