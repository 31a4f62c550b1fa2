"""Small landed tables built in tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from conftest import data_dir
from monthcast.sources.columns import IMACEC_COLUMNS, IVCM_RAW, PIB_COLUMNS, RAIN_COLUMNS
from monthcast.sources.feeds import FeedSet

BANK_EXTRA = (
    "Impuesto_al_valor_agregado",
    "Derechos_de_Importacion",
    "Precio_del_cobre_refinado_BML_dolareslibra",
    "Tipo_de_cambio_del_dolar_observado_diario",
    "Ocupados",
    "Indice_de_tipo_de_cambio_real_TCR",
    "Nota_de_la_serie",
    "No_sabe__No_responde_Miles_de_personas",
)
RAIN_HEADER = ["date", *RAIN_COLUMNS]
BANK_HEADER = ["Periodo", *IMACEC_COLUMNS, *PIB_COLUMNS, IVCM_RAW, *BANK_EXTRA]
PRICE_HEADER = ["Anio", "Mes", "Precio_leche"]
MESES = ["Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]


def rain_row(series, file, line, date, value="1.5", **over):
    row = {"series_id": series, "file_name": file, "line_no": line, "date": date, **{c: value for c in RAIN_COLUMNS}}
    row.update(over)
    return row


def bank_row(series, file, line, period, pib="1.234.567", idx="102.662.016", **over):
    row = {"series_id": series, "file_name": file, "line_no": line, "Periodo": period}
    row.update({c: pib for c in PIB_COLUMNS})
    row.update({c: idx for c in (*IMACEC_COLUMNS, IVCM_RAW)})
    row.update({c: None for c in BANK_EXTRA})
    row.update(over)
    return row


def price_row(series, file, line, year, month_idx, price):
    return {"series_id": series, "file_name": file, "line_no": line, "Anio": str(year), "Mes": MESES[month_idx - 1], "Precio_leche": price}


def month_rows(series, file, months, price=lambda i: f"{100 + i}.5"):
    """Complete rain, bank and price lines for consecutive (year, month) pairs."""
    rain, bank, prices = [], [], []
    for i, (y, m) in enumerate(months, start=1):
        rain.append(rain_row(series, file + "/lluvias.csv", i, f"{y}-{m:02d}-01", value=f"{i}.25"))
        bank.append(bank_row(series, file + "/indicadores.csv", i, f"{y}-{m:02d}-01 00:00:00 UTC", pib=f"{i}.000.{i:03d}", idx=f"10{i % 10}.{i:03d}.001"))
        prices.append(price_row(series, file + "/precio.csv", i, y, m, price(i)))
    return rain, bank, prices


def files_for(series, batch, prefix, origin, at):
    return [
        (f"{prefix}/lluvias.csv", batch, series, origin, at, RAIN_HEADER),
        (f"{prefix}/indicadores.csv", batch, series, origin, at, BANK_HEADER),
        (f"{prefix}/precio.csv", batch, series, origin, at, PRICE_HEADER),
    ]


def feed_set(spark: SparkSession, rain, bank, price, files) -> FeedSet:
    rain_schema = "series_id long, file_name string, line_no int, " + ", ".join(f"{c} string" for c in RAIN_HEADER)
    bank_schema = "series_id long, file_name string, line_no int, " + ", ".join(f"{c} string" for c in BANK_HEADER)
    price_schema = "series_id long, file_name string, line_no int, Anio string, Mes string, Precio_leche string"
    landing = spark.createDataFrame(
        files, "file_name string, batch_id long, series_id long, origin string, uploaded_at timestamp_ntz, header array<string>"
    )
    cols = spark.read.parquet(data_dir("sf0.001") + "/feed_columns.parquet")
    return FeedSet(
        rain=spark.createDataFrame([tuple(r[c] for c in ["series_id", "file_name", "line_no", *RAIN_HEADER]) for r in rain], rain_schema),
        bank=spark.createDataFrame([tuple(r[c] for c in ["series_id", "file_name", "line_no", *BANK_HEADER]) for r in bank], bank_schema),
        price=spark.createDataFrame([tuple(r[c] for c in ["series_id", "file_name", "line_no", *PRICE_HEADER]) for r in price], price_schema),
        landing=landing,
        feed_columns=cols,
    )


def ts(y, m, d=1, h=0):
    return dt.datetime(y, m, d, h)
