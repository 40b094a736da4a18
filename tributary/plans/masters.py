"""Exported master files of the pharmacy, loaded into typed raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary import session
from tributary.sources.tables import read_master_csv

#: Columns of each export, in file order; the first one is the identifier.
EXPORTS = {
    "medicamentos": "medicamento_id bigint, nome string, categoria string, fabricante string, principio_ativo string, "
                    "preco_unitario decimal(10,2), validade_dias_padrao int, armazenamento_refrigerado boolean, "
                    "createdt timestamp_ntz",
    "salas_estoque": "sala_id bigint, nome string, regiao string, cidade string, uf string, capacidade_m3 decimal(12,4), "
                     "createdt timestamp_ntz",
    "clientes": "cliente_id bigint, nome string, tipo_cliente string, cidade string, uf string, sala_id_principal bigint, "
                "createdt timestamp_ntz",
}
COLUMNS = [
    "tabela", "id", "nome", "categoria", "fabricante", "principio_ativo", "preco_unitario", "validade_dias_padrao",
    "armazenamento_refrigerado", "regiao", "tipo_cliente", "cidade", "uf", "capacidade_m3", "sala_id_principal", "createdt",
]


def load_exports(spark: SparkSession, exports: str) -> DataFrame:
    """Load the CSV files below ``exports/<table>`` into typed raw tables.

    Returns all records under common column names, with ``tabela`` naming the
    table; a column that a master lacks is null. A record that does not fit
    its types fails the load.
    """
    session.prepare(spark)
    folder = session.run_folder(spark, "raw-masters")
    loaded = []
    for table, columns in EXPORTS.items():
        schema = T.StructType.fromDDL(columns)
        read_master_csv(spark, f"{exports}/{table}", schema).write.parquet(f"{folder}/{table}")
        stored = spark.read.schema(schema).parquet(f"{folder}/{table}")
        loaded.append(stored.withColumnRenamed(schema.names[0], "id").withColumn("tabela", F.lit(table)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loaded).select(*COLUMNS)
