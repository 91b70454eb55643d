"""Test that registered SQL functions match the library's expressions and transforms."""

import re

import pytest
from pyspark.sql.types import StructType

from civicroles.operators import search
from civicroles.plans import sql
from civicroles.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOW,
    assert_same_rows,
    index_by_key,
    make_warehouse,
    get_query_plan,
    records,
)

# Test input expression for each SQL function that takes a `value` parameter.
ARGUMENT_EXPRESSIONS = {
    "strip_markup": "'<p>' || description || ' <b'",
    "feed_date": "date_format(posted_date, if(is_remote, 'EEE, dd MMM yyyy HH:mm:ss Z', 'yyyy-MM-dd'))",
    "place_city": "location_city || ' , ' || location_state",
    "state_code": "location_state",
    "state_spellings": "location_state",
    "employment_spelling": "employment_type",
    "yearly_pay": "salary_max",
}


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def warehouse(request, spark, small_dir, tmp_path_factory):
    session = spark.newSession()
    if request.param == "ordinary":
        warehouse = Warehouse(session, small_dir)
    else:
        warehouse = make_warehouse(
            session, tmp_path_factory.mktemp("sql"), **generate_edge_case_tables(seed=2)
        )
    sql.register(warehouse, NOW)
    return warehouse


def test_scalar_functions_equal_their_expressions(warehouse):
    for name, (parameter_ddl, build_expr) in sql.build_scalar_functions(
        warehouse
    ).items():
        input_df = warehouse.read("jobs").selectExpr(
            "*",
            f"{ARGUMENT_EXPRESSIONS.get(name, 0)} as value",
            "salary_basis as basis",
        )
        call_expr = (
            f"{name}({', '.join(StructType.fromDDL(parameter_ddl).names)}) as called"
        )
        comparison_df = input_df.withColumn("built", build_expr()).selectExpr(
            call_expr, "built"
        )
        results = comparison_df.toArrow().to_pydict()
        assert (
            results["called"] == results["built"]
            and len(set(map(str, results["built"]))) > 1
        ), name
        assert "Python" not in get_query_plan(comparison_df)


def test_table_functions_equal_their_transforms(warehouse):
    for name, transform in sql.build_table_functions(warehouse, NOW).items():
        result_df = warehouse.spark.sql(f"SELECT * FROM {name}()")
        assert_same_rows(records(result_df), records(transform(warehouse.read("jobs"))))
        assert "Python" not in get_query_plan(result_df)
    assert not warehouse.table("jobs").latest()


def test_search_function_matches_board_search_and_pushes_down_filters(warehouse):
    for arguments, filters in {
        "": search.Filters(),
        "phrase => 'AN', remote_only => true": search.Filters(text="AN", remote=True),
        "state_name => 'Virginia', org_type => 'federal'": search.Filters(
            state="Virginia", org_types=["federal"]
        ),
        "sector_name => 'legal'": search.Filters(sector="legal"),
    }.items():
        result_df = warehouse.spark.sql(f"SELECT id FROM search_jobs({arguments})")
        assert (
            index_by_key(result_df).keys()
            == index_by_key(
                search.filter_postings(
                    warehouse.read("jobs"), filters, warehouse.states
                )
            ).keys()
        )
    assert re.search(
        r"PushedFilters: .*EqualTo\(sector,legal\)", get_query_plan(result_df)
    )
    assert not re.search("ReadSchema: .*description", get_query_plan(result_df))


def test_statement_requires_only_referenced_tables(spark, tmp_path):
    warehouse = make_warehouse(
        spark.newSession(), tmp_path, jobs=None, cleanup_rules=None
    )
    statement = "SELECT State_Code(state_name) AS code FROM us_states WHERE infer_sector('Attorney') = 'legal'"
    assert sorted(index_by_key(sql.run(warehouse, statement, NOW), "code")) == [
        "DC",
        "IL",
        "TX",
        "VA",
    ]
