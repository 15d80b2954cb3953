"""Business constants of the roll-out jobs, kept in one place.

The values below are the ones the source systems use; they are plain data so a
team can adjust them without touching the transforms.
"""

from __future__ import annotations

import datetime as _dt

# Stage name (trimmed, upper-cased) that marks a construction work as finished.
FINISHED_STAGE = "OBRAS FINALIZADAS"

# List name written on every card of a finished work.
CARD_LIST_NAME = "Obras Finalizadas"

# Device type id of a fibre access box in the network inventory.
BOX_TYPE_ID = 3

# Upper-cased port states that count as taken, and the one that counts as free.
BUSY_STATES = ("RESERVADO", "OCUPADO")
FREE_STATE = "LIBRE"

# Text inside a port seal that marks brand B; every other non-null seal is brand W.
BRAND_B_SEAL_MARK = "BWA"
BRAND_B = "B"
BRAND_W = "W"
BRANDS = (BRAND_W, BRAND_B)

# Wholesale registration state of an installed port.
INSTALLED_STATE = "INSTALADA"

# Bill types that are credit notes and are subtracted from billing.
CREDIT_NOTE_TYPES = (4, 8, 11, 15, 17)

# Help-desk category of a technology change, and the resolved state.
TECH_CHANGE_CATEGORY = 137
RESOLVED_STATE = "cerrado (resuelto)"

# Billing-log markers of a fibre activation: action contains NODE_ACTION_MARK and
# new value contains FTTH_MARK, both ignoring case.
NODE_ACTION_MARK = "nodo"
FTTH_MARK = "ftth"

# Contract status text (ignoring case) that marks a cancelled contract.
CANCELLED_STATUS_MARK = "low"

# Task property labels pivoted into a work description, by output column.
PROPERTY_LABELS = {
    "tipo_obra": "Tipo de obra",
    "geo": "Coordenadas",
    "posteo": "Permisos OK",
    "fecha_presupuesto": "Fecha solicitud cotización",
    "valor_presupuesto": "Cotización OBRA USD:",
    "naps": "Nomenclatura NAPs",
}

# Property type that only separates groups in the project tool and carries no value.
SEPARATOR_TYPE = "separator"

# Day of the month on which billing closes.
CLOSE_DAY = 28

# Last day of the extracts' period; reports "at the end of the period" use it.
PERIOD_END = _dt.date(2026, 12, 28)

# Origin of the day axis of the exchange-rate trend fit.
FX_TREND_ORIGIN = _dt.date(2019, 1, 1)
