"""Works reports against their SQL statements, on the extracts and on the odd copy."""

from __future__ import annotations

import pytest

from fibreline.plans import works
from tests.oracle import assert_matches_sql

CASES = [
    (works.parse_task_stages, works.PARSE_TASK_STAGES_SQL),
    (works.finished_tasks, works.FINISHED_TASKS_SQL),
    (works.card_rows, works.CARD_ROWS_SQL),
    (works.finished_tasks_without_description, works.FINISHED_TASKS_WITHOUT_DESCRIPTION_SQL),
    (works.nap_labels, works.NAP_LABELS_SQL),
    (works.card_nap_pairs, works.CARD_NAP_PAIRS_SQL),
    (works.nap_registry_rows, works.NAP_REGISTRY_ROWS_SQL),
    (works.property_conflicts, works.PROPERTY_CONFLICTS_SQL),
    (works.task_root_ancestor, works.TASK_ROOT_ANCESTOR_SQL),
    (works.linked_work_groups, works.LINKED_WORK_GROUPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_description_takes_the_greatest_value_of_each_label(spark):
    import datetime as dt
    import decimal

    from fibreline.operators import works as operators

    tasks = spark.createDataFrame([(1, " Work "), (2, "Bare")], "task_id bigint, name string")
    empty = (None, None, None, None, None)
    rows = [
        (1, "Tipo de obra", "selection", "Aerial", "x", None, None, None),
        (1, "Tipo de obra", "selection", "Buried", None, None, None, None),
        (1, "Coordenadas", "char", None, "1,2", None, None, None),
        (1, "Permisos OK", "boolean", None, None, False, None, None),
        (1, "Fecha solicitud cotización", "date", None, None, None, dt.date(2024, 2, 3), None),
        (1, "Cotización OBRA USD:", "float", None, None, None, None, decimal.Decimal("12.50")),
        (1, "Nomenclatura NAPs", "text", None, "N1,N2", None, None, None),
        (1, "Nomenclatura NAPs", None, None, "Z9", None, None, None),
        (2, "Observaciones", "separator", *empty),
    ]
    schema = "task_id bigint, label string, type string, selection_label string, value_text string, value_boolean boolean, value_date date, value_number decimal(18,2)"
    found = [tuple(r) for r in operators.describe_tasks(tasks, spark.createDataFrame(rows, schema)).collect()]
    assert found == [("1", " Work ", "Buried", "1,2", None, "0", "2024-02-03", "12.50", "N1,N2", None)]


@pytest.mark.parametrize(
    "stage,name",
    [('[3, "OBRAS FINALIZADAS"]', "OBRAS FINALIZADAS"), ("[3, 'OBRAS FINALIZADAS']", None), ('[3, "OBRAS FINALIZADAS"] x', None), ("false", None), ("", None)],
)
def test_only_a_whole_json_text_is_a_stage(spark, stage, name):
    from fibreline.functions import stage_name

    assert spark.createDataFrame([(stage,)], "stage string").select(stage_name("stage")).first()[0] == name


def test_nothing_may_follow_a_json_value(spark):
    from fibreline.functions import stage_name, strict_json

    good = ['[3, "A]"]', ' {"a": [1]} ', "7", '"]}"']
    bad = ["[3, 4]] x", "[3, 4]]", "[1] [2]", "1, 2", '{"a": 1}]', '{"a": 1}] junk', '{"a": 1}}', '1, "b": 2', '1], "b": [2', "", "x", None]
    rows = spark.createDataFrame([(text,) for text in good + bad], "text string")
    kept = rows.filter(strict_json("text").isNotNull()).collect()
    assert sorted(r["text"] for r in kept) == sorted(good)
    assert rows.filter(stage_name("text").isNotNull()).count() == 1
