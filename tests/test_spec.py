"""Tests for parsing and validating table specs loaded from JSON."""

import json

import pytest

from lakeferry import MergeRule, TableSpec, TableType
from lakeferry.spec import split_table_name

REQUIRED_FIELDS = {
    "name": "items",
    "key": "id",
    "ordering": "version",
    "partition": "shelf",
}


@pytest.mark.parametrize("role", REQUIRED_FIELDS)
def test_rejects_missing_or_blank_required_field(role):
    with pytest.raises(ValueError, match=role):
        TableSpec.from_dict(
            {name: value for name, value in REQUIRED_FIELDS.items() if name != role}
        )
    with pytest.raises(ValueError, match=role):
        TableSpec.from_dict({**REQUIRED_FIELDS, role: " "})


@pytest.mark.parametrize(
    "entry", [{"orderng": "x"}, {"table_type": "x"}, {"rule": "x"}]
)
def test_rejects_unknown_field_or_enum_value(entry):
    with pytest.raises(ValueError):
        TableSpec.from_dict({**REQUIRED_FIELDS, **entry})


def test_string_fields_are_normalised_and_round_trip_through_json():
    overrides = {"key": "a, b", "derived_partition": " ", "table_type": "merge_on_read"}
    spec = TableSpec.from_dict({**REQUIRED_FIELDS, **overrides})
    assert (spec.key, spec.derived_partition) == (("a", "b"), None)
    assert (spec.table_type, spec.rule) == (
        TableType.MERGE_ON_READ,
        MergeRule.ORDERING_WINS,
    )
    assert TableSpec.from_dict(json.loads(json.dumps(spec.to_dict()))) == spec


def test_database_defaults_to_ods():
    assert TableSpec.from_dict(REQUIRED_FIELDS).qualified_name == "ods.items"
    assert [split_table_name("items"), split_table_name("raw.items")] == [
        ("ods", "items"),
        ("raw", "items"),
    ]
