"""Reports on construction works: finished tasks, cards, descriptions and box lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline.operators import graph, works
from fibreline.plans.sql_parts import BOX_LISTS_CTE, FINISHED_CTE
from fibreline.sources.extracts import Extracts


def parse_task_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's raw stage value as stage id and name; null when not a well-formed pair."""
    return works.parse_task_stages(Extracts(spark, data_dir).tasks)


def finished_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished top-level construction works: task_id, name."""
    return works.finished_works(Extracts(spark, data_dir).tasks)


FINISHED_TASKS_SQL = f"WITH {FINISHED_CTE} SELECT task_id, name FROM finished"


def card_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card rows of finished works in the card table layout."""
    return works.card_rows(works.finished_works(Extracts(spark, data_dir).tasks))


CARD_ROWS_SQL = f"""WITH {FINISHED_CTE}
SELECT CAST(task_id AS VARCHAR) AS list_id, CAST(task_id AS VARCHAR) AS card_id,
       'Obras Finalizadas' AS list_name, name AS card_name
FROM finished"""


def task_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description rows of every task with a usable property, finished or not."""
    x = Extracts(spark, data_dir)
    return works.describe_tasks(x.tasks, x.task_properties)


def finished_tasks_without_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished works lacking any usable property: they count as new on every run."""
    x = Extracts(spark, data_dir)
    return works.works_without_description(works.finished_works(x.tasks), x.task_properties)


FINISHED_TASKS_WITHOUT_DESCRIPTION_SQL = f"""WITH {FINISHED_CTE}
SELECT task_id, name FROM finished f
WHERE NOT EXISTS (SELECT 1 FROM task_properties p WHERE p.task_id = f.task_id
                  AND p.type IS NOT NULL AND p.type <> 'separator')"""


def _box_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Extracts(spark, data_dir)
    return works.work_box_lists(works.finished_works(x.tasks), x.task_properties)


def nap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box labels listed by finished works, as used for port lookups."""
    return works.nap_labels(_box_lists(spark, data_dir))


NAP_LABELS_SQL = f"WITH {BOX_LISTS_CTE} SELECT CAST(task_id AS VARCHAR) AS card_id, nap FROM labels"


def card_nap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of every finished work's box list, empty items kept, for card assignment."""
    return works.card_nap_pairs(_box_lists(spark, data_dir))


CARD_NAP_PAIRS_SQL = f"WITH {BOX_LISTS_CTE} SELECT CAST(task_id AS VARCHAR) AS card_id, nap FROM items"


def nap_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registry labels (dots and spaces removed), owned by the lowest work id."""
    return works.nap_registry_rows(_box_lists(spark, data_dir))


NAP_REGISTRY_ROWS_SQL = f"""WITH {BOX_LISTS_CTE}
SELECT CAST(min(task_id) AS VARCHAR) AS card_id, replace(nap, '.', '') AS nap
FROM labels GROUP BY replace(nap, '.', '')"""


def property_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task properties with several distinct values for one label."""
    return works.property_conflicts(Extracts(spark, data_dir).task_properties)


PROPERTY_CONFLICTS_SQL = r"""
WITH v AS (
  SELECT task_id, label, coalesce(selection_label, value_text,
      CASE WHEN value_boolean THEN 'true' WHEN NOT value_boolean THEN 'false' END,
      strftime(value_date, '%Y-%m-%d'), CAST(value_number AS VARCHAR)) AS value
  FROM task_properties WHERE type IS NOT NULL AND type <> 'separator'
)
SELECT task_id, label, count(DISTINCT value) AS value_count, count(*) AS row_count
FROM v WHERE value IS NOT NULL GROUP BY task_id, label HAVING count(DISTINCT value) >= 2"""


def budget_by_work_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budgeted dollars of finished works by work type."""
    x = Extracts(spark, data_dir)
    return works.budget_by_work_type(works.describe_tasks(works.finished_works(x.tasks), x.task_properties))


def task_root_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's top-level work, the depth below it, and whether that work is finished."""
    tasks = Extracts(spark, data_dir).tasks
    roots = graph.root_ancestors(tasks.select(F.col("task_id").alias("id"), F.col("parent_id").alias("parent")))
    finished = works.finished_works(tasks).select(F.col("task_id").alias("root_id"), F.lit(True).alias("f"))
    return roots.join(finished, "root_id", "left").select(
        F.col("id").alias("task_id"),
        "root_id",
        F.col("depth").cast("int").alias("depth"),
        F.when(F.col("root_id").isNotNull(), F.coalesce("f", F.lit(False))).alias("root_finished"),
    )


def linked_work_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished works connected through shared box labels, as connected components."""
    x = Extracts(spark, data_dir)
    finished = works.finished_works(x.tasks)
    box_lists = works.work_box_lists(finished, x.task_properties)
    edges = works.nap_labels(box_lists).select(F.col("card_id").cast("bigint").alias("node"), F.col("nap").alias("link"))
    comps = graph.connected_components(finished.select(F.col("task_id").alias("node")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return graph.look_up(comps, sizes, "component", "node").select(
        F.col("node").alias("task_id"), F.col("component").alias("group_id"), "group_size"
    )


TASK_ROOT_ANCESTOR_SQL = f"""WITH RECURSIVE walk(task_id, cur, depth, path) AS (
  SELECT task_id, task_id, 0, [task_id] FROM tasks
  UNION ALL
  SELECT w.task_id, t.parent_id, w.depth + 1, list_append(w.path, t.parent_id)
  FROM walk w JOIN tasks t ON t.task_id = w.cur
  WHERE t.parent_id IN (SELECT task_id FROM tasks) AND NOT list_contains(w.path, t.parent_id)
),
{FINISHED_CTE},
last AS (
  SELECT w.task_id, w.cur, w.depth, w.path, t.parent_id AS next
  FROM walk w JOIN tasks t ON t.task_id = w.cur
  QUALIFY row_number() OVER (PARTITION BY w.task_id ORDER BY w.depth DESC) = 1
),
resolved AS (
  SELECT task_id,
         CASE WHEN next IS NULL OR next NOT IN (SELECT task_id FROM tasks) THEN cur END AS root_id,
         CASE WHEN next IS NULL OR next NOT IN (SELECT task_id FROM tasks) THEN depth END AS depth
  FROM last
)
SELECT r.task_id, r.root_id, CAST(r.depth AS INTEGER) AS depth,
       CASE WHEN r.root_id IS NOT NULL THEN r.root_id IN (SELECT task_id FROM finished) END AS root_finished
FROM resolved r"""


LINKED_WORK_GROUPS_SQL = f"""WITH RECURSIVE {BOX_LISTS_CTE},
edges AS (
  SELECT DISTINCT a.task_id AS x, b.task_id AS y FROM labels a JOIN labels b ON a.nap = b.nap
  UNION SELECT task_id, task_id FROM finished
),
reach(x, y) AS (
  SELECT x, y FROM edges
  UNION
  SELECT r.x, e.y FROM reach r JOIN edges e ON e.x = r.y
)
SELECT f.task_id, min(r.y) AS group_id, count(DISTINCT r.y) AS group_size
FROM finished f JOIN reach r ON r.x = f.task_id
GROUP BY f.task_id"""


PARSE_TASK_STAGES_SQL = r"""
WITH s AS (
  SELECT task_id, parent_id, stage,
         json_valid(stage) AND json_type(stage) = 'ARRAY' AND json_array_length(stage) >= 2 AS pair
  FROM tasks
)
SELECT task_id,
       CASE WHEN pair AND json_type(stage, '$[0]') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(stage, '$[0]') AS BIGINT) END AS stage_id,
       CASE WHEN pair THEN json_extract_string(stage, '$[1]') END AS stage_name,
       parent_id IS NULL AS is_root
FROM s"""


def spare_ports_near_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three finished works with free ports nearest to each unfinished work, to see whether their boxes could serve it."""
    x = Extracts(spark, data_dir)
    return works.spare_ports_near_works(x.tasks, x.task_properties, x.devices, x.ports)


SPARE_PORTS_NEAR_WORKS_SQL = f"""WITH {BOX_LISTS_CTE},
numbers AS (
  SELECT t.task_id, regexp_extract_all(max(p.value_text), '-?[0-9]+(?:\\.[0-9]+)?') AS n
  FROM tasks t JOIN task_properties p ON p.task_id = t.task_id
  WHERE t.parent_id IS NULL AND p.label = 'Coordenadas' AND p.type IS NOT NULL AND p.type <> 'separator' GROUP BY 1
),
placed AS (
  SELECT task_id, CAST(n[1] AS DOUBLE) AS lat, CAST(n[2] AS DOUBLE) AS lon FROM numbers
  WHERE len(n) >= 2 AND abs(CAST(n[1] AS DOUBLE)) <= 90 AND abs(CAST(n[2] AS DOUBLE)) <= 180
),
free AS (
  SELECT l.task_id, count(DISTINCT p.port_id) AS free_ports
  FROM labels l JOIN devices d ON d.label = l.nap AND d.type_id = 3 JOIN ports p ON p.device_id = d.device_id
  WHERE upper(p.state) = 'LIBRE' GROUP BY 1
),
pairs AS (
  SELECT a.task_id, b.task_id AS near_task_id, f.free_ports,
         CAST(round(2 * 6371000 * asin(sqrt(least(1, pow(sin((radians(a.lat) - radians(b.lat)) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(a.lon) - radians(b.lon)) / 2), 2))))) AS BIGINT) AS distance_m
  FROM placed a, placed b JOIN free f ON f.task_id = b.task_id
  WHERE a.task_id NOT IN (SELECT task_id FROM finished)
)
SELECT task_id, CAST(row_number() OVER (PARTITION BY task_id ORDER BY distance_m, near_task_id) AS INTEGER) AS place,
       near_task_id, distance_m, free_ports
FROM pairs QUALIFY place <= 3"""
