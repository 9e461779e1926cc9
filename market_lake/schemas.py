"""Explicit schemas for every input the library reads.

Schema inference is never used: it would parse the account codes ``3.1`` and ``3.10`` as the same
number, and would infer different types for different years of the same report.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INTEGER = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BALANCE_SHEET = build_schema(
    cnpj_cia=STRING,
    dt_refer=DATE,
    versao=LONG,
    cd_cvm=LONG,
    escala_moeda=STRING,
    cd_conta=STRING,
    ds_conta=STRING,
    vl_conta=DOUBLE,
    dt_receb=DATE,
)

INCOME_STATEMENT = build_schema(
    cnpj_cia=STRING,
    dt_refer=DATE,
    versao=LONG,
    cd_cvm=LONG,
    escala_moeda=STRING,
    dt_ini_exerc=DATE,
    cd_conta=STRING,
    ds_conta=STRING,
    vl_conta=DOUBLE,
    dt_receb=DATE,
)

# Assets (bpa), liabilities and equity (bpp), and the income statement (dre).
STATEMENTS = {"bpa": BALANCE_SHEET, "bpp": BALANCE_SHEET, "dre": INCOME_STATEMENT}

SECURITIES = build_schema(
    cnpj_companhia=STRING,
    data_referencia=DATE,
    valor_mobiliario=STRING,
    mercado=STRING,
    codigo_negociacao=STRING,
    segmento=STRING,
    data_fim_negociacao=DATE,
    data_fim_listagem=DATE,
)

CAPITAL = build_schema(
    cnpj_companhia=STRING,
    data_referencia=DATE,
    tipo_capital=STRING,
    quantidade_acoes_ordinarias=LONG,
    quantidade_acoes_preferenciais=LONG,
    quantidade_total_acoes=LONG,
)

REPORTS = {**STATEMENTS, "valor_mobiliario": SECURITIES, "capital_social": CAPITAL}

PRICE_BARS = build_schema(
    stock=STRING,
    trade_date=DATE,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    adjusted_close=DOUBLE,
    volume=LONG,
    dividend_amount=DOUBLE,
    split_coefficient=DOUBLE,
)

ARCHIVES = build_schema(file_name=STRING, zip_bytes=BINARY)
PAYLOADS = build_schema(
    payload_id=LONG, file_name=STRING, fetched_at=TIMESTAMP, json_text=STRING
)
INDEX_PAGES = build_schema(
    page_id=LONG, doc_type=STRING, base_url=STRING, fetched_at=TIMESTAMP, html=STRING
)
ACCOUNT_LABELS = build_schema(
    label_id=LONG, report=STRING, cd_conta=STRING, ds_conta=STRING, conta=STRING
)
INDICATOR_RULES = build_schema(
    conta=STRING, report=STRING, match_column=STRING, match_value=STRING
)
