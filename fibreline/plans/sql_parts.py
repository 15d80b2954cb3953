"""SQL fragments shared by the SQL statements of several reports (DuckDB dialect)."""

# Top-level tasks whose stage names the finished stage, trimmed and upper-cased.
FINISHED_CTE = r"""
finished AS (
  SELECT task_id, name FROM tasks
  WHERE parent_id IS NULL
    AND json_valid(stage) AND json_type(stage) = 'ARRAY' AND json_array_length(stage) >= 2
    AND upper(regexp_replace(json_extract_string(stage, '$[1]'), '^\s+|\s+$', '', 'g')) = 'OBRAS FINALIZADAS'
)"""

# Box-list text of each finished work: the greatest over usable property rows.
BOX_LISTS_CTE = FINISHED_CTE + r""",
box_lists AS (
  SELECT p.task_id, max(p.value_text) AS naps
  FROM task_properties p JOIN finished f ON f.task_id = p.task_id
  WHERE p.label = 'Nomenclatura NAPs' AND p.type IS NOT NULL AND p.type <> 'separator'
  GROUP BY p.task_id
  HAVING max(p.value_text) IS NOT NULL
),
items AS (
  SELECT task_id, replace(unnest(string_split(naps, ',')), ' ', '') AS nap
  FROM box_lists WHERE naps <> ''
),
labels AS (SELECT task_id, nap FROM items WHERE nap <> '')"""

# Occupancy groups: (label, capacity) over devices of any type, ports with a state.
OCCUPANCY_CTE = r"""
groups AS (
  SELECT d.label AS nap, d.capacity AS bocas,
         count(CASE WHEN upper(p.state) IN ('RESERVADO', 'OCUPADO') THEN 1 END) AS ocupacion
  FROM ports p JOIN devices d ON d.device_id = p.device_id
  WHERE p.state IS NOT NULL
  GROUP BY d.label, d.capacity
),
label_occ AS (SELECT nap, max(ocupacion) AS ocupacion FROM groups GROUP BY nap)"""

# Distinct movements, one per movement id, with the bill sign applied.
MOVEMENTS_CTE = r"""
mv AS (
  SELECT DISTINCT movement_id, customer_id, kind, bill_type_id, amount, movement_date FROM movements
),
signed AS (
  SELECT *, CASE WHEN kind = 'bill' AND coalesce(bill_type_id IN (4, 8, 11, 15, 17), false)
                 THEN -amount ELSE amount END AS s_amount
  FROM mv
)"""
