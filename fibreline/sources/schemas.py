"""Declared schemas of the raw extracts and of the published targets."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw extracts, one per source table, in their landed column order.
RAW_SCHEMAS: dict[str, str] = {
    "tasks": "task_id bigint, name string, parent_id bigint, stage string, write_date timestamp_ntz",
    "task_properties": (
        "task_id bigint, label string, type string, selection_label string, value_text string, "
        "value_boolean boolean, value_date date, value_number decimal(18,2)"
    ),
    "devices": "device_id bigint, label string, type_id int, capacity int, created_at timestamp_ntz",
    "ports": (
        "port_id bigint, device_id bigint, port_number int, state string, seal string, "
        "customer_code string, updated_at timestamp_ntz"
    ),
    "registrations": (
        "registration_id bigint, company string, state string, item_id bigint, connector_id bigint, "
        "date_from date, date_cancel date, created_at timestamp_ntz"
    ),
    "customers": (
        "customer_id bigint, system string, code bigint, total_payed decimal(18,2), "
        "total_credit decimal(18,2), categories array<string>, created_at timestamp_ntz"
    ),
    "customer_log": "customer_id bigint, logged_at timestamp_ntz, action string, new_value string",
    "contracts": "contract_id bigint, customer_id bigint, from_date date, to_date date, status string",
    "contract_details": "detail_id bigint, contract_id bigint, to_date date",
    "movements": (
        "movement_id bigint, customer_id bigint, kind string, bill_type_id int, amount decimal(18,2), "
        "movement_date date, recorded_at timestamp_ntz"
    ),
    "tickets": (
        "ticket_id bigint, system string, customer_code bigint, category_id int, state string, "
        "opened_at timestamp_ntz, closed_at timestamp_ntz"
    ),
    "fx_quotes": "fetched_at timestamp_ntz, payload string",
}

# Logs that reports over time read; the monthly jobs do without them.
LOG_SCHEMAS: dict[str, str] = {
    "port_history": (
        "change_id bigint, port_id bigint, changed_at timestamp_ntz, state string, seal string, customer_code string"
    ),
}

# Published targets.
CARDS = "list_id string, card_id string, list_name string, card_name string"
CARD_DESCRIPTION = (
    "card_id string, nombre_obra string, tipo_obra string, geo string, cantidad string, posteo string, "
    "fecha_presupuesto string, valor_presupuesto string, naps string, solicitado_por string"
)
PORT_LEDGER = (
    "id string, nap string, bocas int, ocupacion bigint, precinto string, codigo_cliente string, "
    "empresa string, fecha_alta date, fecha_baja date, card_id string"
)
OCCUPANCY_REGISTRY = "card_id string, nap string, ocupacion bigint, bocas int"
CONTRACT_HISTORY = (
    "fecha date, codigo_cliente string, inicio_contrato date, monto_abonado decimal(18,2), "
    "monto_facturado decimal(18,2), cont_estado string, fin_contrato date, cus_categoria string, "
    "cambio_tecnologia boolean, fecha_cambio_tec timestamp_ntz"
)
BILLING_CLOSES = (
    "run_date date, period date, system string, bills bigint, net_billed decimal(38,2), payments bigint, paid decimal(38,2)"
)
FX_RATES = "fecha date, compra decimal(18,4), venta decimal(18,4)"
FX_QUOTES = "fecha date, fetched_at timestamp_ntz, payload string, compra decimal(18,4), venta decimal(18,4)"
FX_QUARANTINE = "fetched_at timestamp_ntz, payload string"

TARGET_SCHEMAS: dict[str, str] = {
    "cards": CARDS,
    "card_description": CARD_DESCRIPTION,
    "naps_obras": PORT_LEDGER,
    "nap_ocupacion_obras": OCCUPANCY_REGISTRY,
    "evolucion_obras": CONTRACT_HISTORY,
    "cierres_facturacion": BILLING_CLOSES,
    "dolar_oficial": FX_RATES,
    "dolar_oficial_quotes": FX_QUOTES,
    "dolar_oficial_quarantine": FX_QUARANTINE,
}


def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL column list, without needing a Spark session."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names
