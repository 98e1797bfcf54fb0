import pytest

from roadledger.operators.duplicates import (
    DuplicateKeyError,
    find_duplicates,
    keep_first,
    keep_last,
    find_page_duplicates,
    require_unique,
)
from tests.support import row_multiset, table

ORDER_COLUMNS = ["page", "pos"]


@pytest.fixture(params=[1, 5])
def versions(request, any_spark):
    """Build two pages of records, each named by its key plus a version letter. A dash denotes a null key."""
    pages = ["1a 2a 2b -a", "1b 3a 1c -b"]
    rows = [
        (page, pos, name[0].strip("-") or None, name)
        for page, record_names in enumerate(pages)
        for pos, name in enumerate(record_names.split())
    ]
    return table(
        any_spark, "page int, pos int, key string, name string", rows[::-1]
    ).repartition(request.param)


def names(df):
    return " ".join(
        row.name for row in sorted(df.select(*ORDER_COLUMNS, "name").collect())
    )


def test_keep_first_and_last_use_ingestion_order_not_physical_order(versions):
    assert names(keep_first(versions, ["key"], ORDER_COLUMNS)) == "1a 2a -a 3a"
    assert names(keep_last(versions, ["key"], ORDER_COLUMNS)) == "2b 3a 1c -b"


def test_find_duplicates_includes_first_occurrence(versions):
    duplicates_df = find_duplicates(versions, ["key"], ORDER_COLUMNS)
    assert names(duplicates_df) == "1a 2a 2b -a 1b 1c -b"
    assert names(duplicates_df.filter("is_first")) == "1a 2a -a"


def test_page_duplicates_exclude_first_occurrences_unique_in_page_and_cross_page_nulls(
    versions,
):
    actual = row_multiset(
        find_page_duplicates(versions, "key", "page", ORDER_COLUMNS),
        "name",
        "within_page",
        "seen_before",
    )
    assert actual == {
        ("2a", True, False): 1,
        ("2b", True, False): 1,
        ("1b", True, True): 1,
        ("1c", True, True): 1,
    }


def test_require_unique_reports_duplicate_key(versions):
    require_unique(versions, "name")
    with pytest.raises(DuplicateKeyError, match="'1' is held by 3 rows"):
        require_unique(versions.dropna(), "key")
