"""Builders for small test inputs. All companies, tickers and figures are synthetic."""

import io
import json
import random
import zipfile
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from market_lake import schemas

Q1 = date(2023, 3, 31)
Q2 = date(2023, 6, 30)
Q3 = date(2023, 9, 30)
Q4 = date(2023, 12, 31)
JANUARY = date(2023, 1, 1)
APRIL = date(2023, 4, 1)
NET_INCOME_DESCRIPTION = "Lucro/Prejuízo Consolidado do Período"

ACCOUNTS_SCHEMA = (
    "report string, dt_refer date, cnpj string, cd_cvm long, cd_conta string, ds_conta string, "
    "vl_conta double"
)
INDICATORS_SCHEMA = (
    "dt_refer date, cnpj string, cd_cvm long, receita double, lucro double, ativo_total double, "
    "ativo_circulante double, passivo_total double, passivo_circulante double, "
    "patrimonio_liquido double"
)

FILING_TABLES = ("itr_bpa", "itr_bpp", "itr_dre", "fca_securities", "fre_capital")
OTHER_TABLES = (
    "price_bars",
    "filing_archives",
    "price_payloads",
    "index_pages",
    "account_labels",
    "indicator_rules",
)


def make_df(
    spark: SparkSession, schema: StructType | str, rows, **defaults
) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns from ``defaults`` or with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [defaults | row for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def make_statement_df(spark, rows, report="dre") -> DataFrame:
    filing_defaults = dict(
        cnpj_cia="A", dt_refer=Q2, versao=1, cd_cvm=7, escala_moeda="UNIDADE"
    )
    account_defaults = dict(
        dt_ini_exerc=APRIL, cd_conta="3.01", ds_conta="Conta", vl_conta=1.0
    )
    return make_df(
        spark, schemas.STATEMENTS[report], rows, **filing_defaults, **account_defaults
    )


def accounts(spark, rows) -> DataFrame:
    return make_df(
        spark, ACCOUNTS_SCHEMA, rows, report="dre", dt_refer=Q2, cnpj="A", cd_cvm=7
    )


def securities(spark, rows) -> DataFrame:
    filing_defaults = dict(
        cnpj_companhia="A", data_referencia=Q1, valor_mobiliario="Ações Ordinárias"
    )
    listing_defaults = dict(mercado="Bolsa", codigo_negociacao="AAAA3", segmento="Novo")
    return make_df(
        spark, schemas.SECURITIES, rows, **filing_defaults, **listing_defaults
    )


def capital(spark, rows) -> DataFrame:
    defaults = dict(cnpj_companhia="A", tipo_capital="Capital Integralizado")
    return make_df(spark, schemas.CAPITAL, rows, **defaults)


def make_bar(day: date, close: float, stock: str = "AAAA3", **overrides) -> dict:
    prices = dict.fromkeys(schemas.PRICE_BARS.names[2:7], float(close))
    defaults = dict(volume=100, dividend_amount=0.0, split_coefficient=1.0)
    return dict(stock=stock, trade_date=day, **prices, **defaults) | overrides


def bars(spark, rows) -> DataFrame:
    return make_df(spark, schemas.PRICE_BARS, rows)


def make_zip(members: dict[str, str], compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("ISO-8859-1"))
    return buffer.getvalue()


def archives(spark, files: dict[str, bytes]) -> DataFrame:
    rows = [dict(file_name=name, zip_bytes=content) for name, content in files.items()]
    return make_df(spark, schemas.ARCHIVES, rows)


def make_statement_archive(cnpj="A", day=Q2, version=1, revenue=10) -> bytes:
    """Build a ZIP of one filing with the given revenue and a balance sheet totalling 100 per side."""
    header = "CNPJ_CIA;DT_REFER;VERSAO;CD_CVM;CD_CONTA;VL_CONTA"
    filing = f"{cnpj};{day};{version};7"
    period_start = day.replace(month=day.month - 2, day=1)
    return make_zip(
        {
            "x_BPA_con_.csv": f"{header}\n{filing};1;100\n",
            "x_BPP_con_.csv": f"{header}\n{filing};2;100\n",
            "x_DRE_con_.csv": f"{header};DT_INI_EXERC\n{filing};3.01;{revenue};{period_start}\n",
        }
    )


def make_listing_archive(cnpj="A", ticker="AAAA3", day=Q1, end_date="") -> bytes:
    header = "CNPJ_Companhia;Data_Referencia;Valor_Mobiliario;Mercado;Codigo_Negociacao"
    text = f"{header};Data_Fim_Listagem\n{cnpj};{day};Ações Ordinárias;Bolsa;{ticker};{end_date}\n"
    return make_zip({"valor_mobiliario.csv": text})


def make_capital_archive(cnpj="A", day=Q2, shares=1000) -> bytes:
    header = "CNPJ_Companhia;Data_Referencia;Tipo_Capital;Quantidade_Total_Acoes"
    return make_zip(
        {
            "capital_social.csv": f"{header}\n{cnpj};{day};Capital Integralizado;{shares}\n"
        }
    )


def vendor_bar(close: object = "10.5") -> dict:
    prices = dict.fromkeys(
        ("1. open", "2. high", "3. low", "4. close", "5. adjusted close"), close
    )
    return prices | {
        "6. volume": "300",
        "7. dividend amount": "0.0",
        "8. split coefficient": "1.0",
    }


def payload_text(series: object) -> str:
    return json.dumps({"About": {}, "Time Series (Daily)": series}, indent=4)


def make_price_payload(closes: dict[str, float]) -> str:
    return payload_text({day: vendor_bar(str(close)) for day, close in closes.items()})


def payloads(spark, rows) -> DataFrame:
    rows_with_ids = [dict(payload_id=index) | row for index, row in enumerate(rows)]
    defaults = dict(
        file_name="stock_price_aaaa3.json", fetched_at=datetime(2024, 1, 1, tzinfo=UTC)
    )
    return make_df(spark, schemas.PAYLOADS, rows_with_ids, **defaults)


def write_dirty_snapshot(source: str, target: Path) -> str:
    """Copy a snapshot, shuffling filing rows and injecting nulls, duplicates and conflicting rows."""
    rng = random.Random(7)
    for name in FILING_TABLES + OTHER_TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        if name in FILING_TABLES:
            rows = table.to_pylist()
            for row in rng.sample(rows, len(rows) // 10):
                null_column, conflict_column = rng.sample(table.column_names, 2)
                rows += [
                    dict(row),
                    row | {conflict_column: rng.choice(rows)[conflict_column]},
                ]
                rng.choice(rows)[null_column] = None
            rng.shuffle(rows)
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, target / f"{name}.parquet")
    return str(target)


def write_empty_snapshot(source: str, target: Path) -> str:
    for name in FILING_TABLES + OTHER_TABLES:
        schema = pq.read_schema(f"{source}/{name}.parquet")
        pq.write_table(schema.empty_table(), target / f"{name}.parquet")
    return str(target)
