"""Court cases: bulk registration, status collection and case refresh.

Registration requests are normalised and routed to a court; valid ones create
their client by exact name and, when the number is new, their case. Landed
court search responses append one raw status per case found, and the newest
non-null status of each case is parsed once with ``from_json`` and written
onto the case table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.courts import compact_date, court_alias, normalize_case_number, strip_blanks
from tributary.functions.names import plain_name
from tributary.functions.parsing import whole_number
from tributary.operators.keys import assign_keys, max_key
from tributary.operators.maintenance import get_or_create, update_from

_NAMED = T.StructType([T.StructField("nome", T.StringType()), T.StructField("codigo", T.StringType())])

# Status payload, with text leaves so that a number sent as text, or text sent
# as a number, never fails the parse; values are cast afterwards.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("dataAjuizamento", T.StringType()),
        T.StructField("grau", T.StringType()),
        T.StructField("nivelSigilo", T.StringType()),
        T.StructField("tribunal", T.StringType()),
        T.StructField("classe", _NAMED),
        T.StructField("formato", _NAMED),
        T.StructField("sistema", _NAMED),
        T.StructField(
            "orgaoJulgador",
            T.StructType(
                [
                    T.StructField("nome", T.StringType()),
                    T.StructField("codigo", T.StringType()),
                    T.StructField("codigoMunicipioIBGE", T.StringType()),
                ]
            ),
        ),
        T.StructField("assuntos", T.ArrayType(_NAMED)),
        T.StructField(
            "movimentos",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("nome", T.StringType()),
                        T.StructField("codigo", T.StringType()),
                        T.StructField("dataHora", T.StringType()),
                        T.StructField("orgaoJulgador", T.StructType([T.StructField("nome", T.StringType())])),
                    ]
                )
            ),
        ),
    ]
)

# Search response: the hits, each with its case document kept as JSON text.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField(
            "hits",
            T.StructType(
                [T.StructField("hits", T.ArrayType(T.StructType([T.StructField("_source", T.StringType())])))]
            ),
        )
    ]
)

# Columns the refresh writes onto a case, in table order.
CASE_FIELDS = [
    "data_ajuizamento", "grau", "nivel_sigilo", "classe_nome", "classe_codigo",
    "formato_nome", "formato_codigo", "sistema_nome", "sistema_codigo", "tribunal",
    "orgao_julgador_nome", "orgao_julgador_codigo", "orgao_julgador_municipio_ibge",
    "assunto_1_nome", "assunto_1_codigo", "ultima_atualizacao",
]

#: The area of a class name in which no keyword is found.
OTHER_AREA = "Outros"


# --------------------------------------------------------------------------- registration


def route_requests(requests: DataFrame) -> DataFrame:
    """Each request's 20-digit number and court alias (null when it cannot be routed)."""
    numero = normalize_case_number(F.col("numero_processo"))
    return requests.select(
        "request_id", numero.alias("numero_limpo")
    ).withColumn("tribunal_alias", court_alias(F.col("numero_limpo")))


def _checked_requests(requests: DataFrame) -> DataFrame:
    number = normalize_case_number(F.col("numero_processo"))
    name = strip_blanks(F.col("cliente_nome"))
    reason = (
        F.when(F.col("numero_limpo").isNull(), F.lit("wrong_length"))
        .when(F.col("tribunal_alias").isNull(), F.lit("unmapped_court"))
        .when(F.coalesce(F.length(F.col("nome")) == 0, F.lit(True)), F.lit("missing_name"))
    )
    return (
        requests.select("request_id", "requested_at", "numero_processo", name.alias("nome"), number.alias("numero_limpo"))
        .withColumn("tribunal_alias", court_alias(F.col("numero_limpo")))
        .withColumn("motivo", reason)
    )


def request_rejects(requests: DataFrame) -> DataFrame:
    """Requests that cannot be registered, each with its first failing reason."""
    return _checked_requests(requests).filter(F.col("motivo").isNotNull()).select(
        "request_id", "numero_processo", "motivo"
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Registrable requests with the trimmed client name, number and court."""
    return _checked_requests(requests).filter(F.col("motivo").isNull()).select(
        "request_id", "requested_at", "nome", "numero_limpo", "tribunal_alias"
    )


def register_clients(clients: DataFrame, requests: DataFrame) -> DataFrame:
    """Clients after registration: unmatched names of valid requests are created."""
    valid = valid_requests(requests)
    return get_or_create(clients.select("id", "nome"), valid.select("nome", "requested_at", "request_id"),
                         "id", "nome", ["requested_at", "request_id"])


def register_cases(cases: DataFrame, clients: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cases after registration, and the inserted rows.

    Each new number takes client and court from its first valid request; a
    name shared by several clients resolves to the smallest id.
    """
    valid = valid_requests(requests)
    client_ids = clients.groupBy("nome").agg(F.min("id").alias("cliente_id"))
    first = valid.groupBy("numero_limpo").agg(
        F.min(F.struct("requested_at", "request_id", "nome", "tribunal_alias")).alias("_f")
    ).select(
        F.col("numero_limpo").alias("numero_processo"),
        F.col("_f.requested_at").alias("requested_at"),
        F.col("_f.request_id").alias("request_id"),
        F.col("_f.nome").alias("nome"),
        F.col("_f.tribunal_alias").alias("tribunal_alias"),
    )
    new = first.join(cases.select("numero_processo"), "numero_processo", "left_anti").join(client_ids, "nome")
    keyed = assign_keys(new, ["requested_at", "request_id"], "id", start=max_key(cases, "id"))
    inserted = keyed.select("id", "cliente_id", "numero_processo", "tribunal_alias")
    return cases.select("id", "cliente_id", "numero_processo", "tribunal_alias").unionByName(inserted), inserted


def client_groups(clients: DataFrame) -> DataFrame:
    """Each client with the one it stands for: the smallest id whose name differs in case, accents and blanks at most.

    A blank name equals no other.
    """
    name = plain_name(F.col("nome"))
    keyed = clients.select("id", "nome", F.when(name == "", F.concat(F.lit("id "), F.col("id").cast("string"))).otherwise(
        F.concat(F.lit("name "), name)).alias("_same"))
    first = keyed.groupBy("_same").agg(F.min("id").alias("cliente_principal_id"))
    return keyed.join(first, "_same").select("id", "nome", "cliente_principal_id")


def move_cases(cases: DataFrame, groups: DataFrame) -> DataFrame:
    """Cases with each client replaced by the one it stands for; unknown clients stay."""
    kept = groups.select(F.col("id").alias("cliente_id"), "cliente_principal_id")
    return cases.join(kept, "cliente_id", "left").withColumn(
        "cliente_id", F.coalesce("cliente_principal_id", "cliente_id")).select(*cases.columns)


# --------------------------------------------------------------------------- statuses


def match_responses(cases: DataFrame, responses: DataFrame, now: Column) -> DataFrame:
    """One new raw status per case found in the landed search responses.

    Bodies that are not a valid JSON object, or have no hit, are skipped; of a
    case's remaining responses the latest fetch wins (ties: greatest body).
    The payload is the first hit's document as JSON text.
    """
    parsed = responses.select(
        "tribunal_alias", "numero_processo", "fetched_at", "body",
        F.get(F.from_json("body", RESPONSE_SCHEMA)["hits"]["hits"], 0)["_source"].alias("_source"),
        F.json_object_keys("body").alias("_keys"),
    ).filter(F.col("_keys").isNotNull() & F.col("_source").isNotNull())
    best = parsed.groupBy("tribunal_alias", "numero_processo").agg(
        F.max(F.struct("fetched_at", "body", "_source")).alias("_b")
    )
    return cases.join(best, ["tribunal_alias", "numero_processo"]).select(
        F.col("id").alias("processo_id"),
        now.cast("timestamp_ntz").alias("data_consulta"),
        F.col("_b._source").alias("payload_bruto"),
    )


def latest_status(statuses: DataFrame, cases: DataFrame) -> DataFrame:
    """Newest non-null payload per known case; a null query time counts as newest."""
    known = statuses.filter(F.col("payload_bruto").isNotNull()).join(
        cases.select(F.col("id").alias("processo_id")), "processo_id", "left_semi"
    )
    best = known.groupBy("processo_id").agg(
        F.max(F.struct(F.col("data_consulta").isNull().alias("_null_time"), "data_consulta", "payload_bruto")).alias("_s")
    )
    return best.select("processo_id", F.col("_s.data_consulta").alias("data_consulta"),
                       F.col("_s.payload_bruto").alias("payload_bruto"))


def parsed_payloads(latest: DataFrame) -> DataFrame:
    """Latest payloads that are JSON objects, parsed once."""
    return latest.filter(F.json_object_keys("payload_bruto").isNotNull()).select(
        "processo_id", F.from_json("payload_bruto", PAYLOAD_SCHEMA).alias("p")
    )


def case_fields(latest: DataFrame, now: Column) -> DataFrame:
    """The fifteen case attributes of each parsed latest payload, and the update time."""
    p = F.col("p")
    first_subject = F.get(p["assuntos"], 0)
    return parsed_payloads(latest).select(
        F.col("processo_id").alias("id"),
        compact_date(p["dataAjuizamento"]).alias("data_ajuizamento"),
        p["grau"].alias("grau"),
        whole_number(p["nivelSigilo"], "int").alias("nivel_sigilo"),
        p["classe"]["nome"].alias("classe_nome"),
        whole_number(p["classe"]["codigo"]).alias("classe_codigo"),
        p["formato"]["nome"].alias("formato_nome"),
        whole_number(p["formato"]["codigo"]).alias("formato_codigo"),
        p["sistema"]["nome"].alias("sistema_nome"),
        whole_number(p["sistema"]["codigo"]).alias("sistema_codigo"),
        p["tribunal"].alias("tribunal"),
        p["orgaoJulgador"]["nome"].alias("orgao_julgador_nome"),
        whole_number(p["orgaoJulgador"]["codigo"]).alias("orgao_julgador_codigo"),
        whole_number(p["orgaoJulgador"]["codigoMunicipioIBGE"]).alias("orgao_julgador_municipio_ibge"),
        first_subject["nome"].alias("assunto_1_nome"),
        whole_number(first_subject["codigo"]).alias("assunto_1_codigo"),
        now.cast("timestamp_ntz").alias("ultima_atualizacao"),
    )


def refresh_cases(cases: DataFrame, latest: DataFrame, now: Column) -> DataFrame:
    """Cases with the attributes of their latest payload; cases without one keep nulls."""
    return update_from(cases, case_fields(latest, now), ["id"], CASE_FIELDS)


def last_movement(latest: DataFrame) -> DataFrame:
    """Movement with the greatest ``dataHora`` text per case ('' when missing; earlier element wins ties)."""
    ranked = F.array_max(
        F.transform(
            F.col("p.movimentos"),
            lambda m, i: F.struct(F.coalesce(m["dataHora"], F.lit("")).alias("k"), (-i).alias("pos"), m.alias("m")),
        )
    )
    return (
        parsed_payloads(latest)
        .filter(F.size("p.movimentos") > 0)
        .select("processo_id", ranked["m"].alias("m"))
        .select(
            "processo_id",
            F.col("m.nome").alias("movimento_nome"),
            whole_number(F.col("m.codigo")).alias("movimento_codigo"),
            F.col("m.dataHora").alias("movimento_data_hora"),
            F.col("m.orgaoJulgador.nome").alias("movimento_orgao_nome"),
        )
    )


def movements(latest: DataFrame) -> DataFrame:
    """One row per docket movement of each parsed latest payload, with its 0-based position."""
    return parsed_payloads(latest).select(
        "processo_id", F.posexplode("p.movimentos").alias("posicao", "m")
    ).select(
        "processo_id",
        F.col("posicao").cast("int").alias("posicao"),
        F.col("m.nome").alias("nome"),
        whole_number(F.col("m.codigo")).alias("codigo"),
        F.col("m.dataHora").alias("data_hora"),
        F.col("m.orgaoJulgador.nome").alias("orgao_nome"),
    )


def movement_news(statuses: DataFrame, cases: DataFrame) -> DataFrame:
    """Every docket movement ever reported of a known case, with the query that first brought it.

    A movement is known by code, name and time text. It is news if the case had
    been queried before, with a payload that parses. Elements of the list that
    are not objects are no movements, and do not hide the others.
    """
    known = statuses.filter(F.json_object_keys("payload_bruto").isNotNull()).join(
        cases.select(F.col("id").alias("processo_id")), "processo_id", "left_semi")
    listed = F.from_json("payload_bruto", "movimentos array<string>")["movimentos"]
    objects = F.filter(F.coalesce(listed, F.array().cast("array<string>")), lambda m: F.json_object_keys(m).isNotNull())
    # A null beside the movements stands for the query itself, so one pass gives the first query of each case too.
    seen = known.select("processo_id", "data_consulta", F.explode(F.array_append(objects, F.lit(None).cast("string"))).alias("m"))
    m = F.from_json("m", "codigo string, nome string, dataHora string")
    first = seen.select("processo_id", "data_consulta", F.col("m").isNotNull().alias("moved"), m.alias("m")).groupBy(
        "processo_id", "moved", whole_number(F.col("m.codigo")).alias("codigo"), F.col("m.nome").alias("nome"),
        F.col("m.dataHora").alias("data_hora")).agg(F.min("data_consulta").alias("primeira_consulta"))
    started = F.min("primeira_consulta").over(Window.partitionBy("processo_id"))
    return first.withColumn("novidade", F.coalesce(started < F.col("primeira_consulta"), F.lit(False))).filter("moved").drop("moved")


def status_history(statuses: DataFrame, cases: DataFrame) -> DataFrame:
    """Per known case: statuses logged, first and last query time, null and unparsable payloads.

    A monitoring view of the collect step; an aggregate per case, so a case
    with a long log is combined map-side.
    """
    known = statuses.join(cases.select(F.col("id").alias("processo_id")), "processo_id", "left_semi")
    parses = F.json_object_keys("payload_bruto").isNotNull()
    return known.groupBy("processo_id").agg(
        F.count(F.lit(1)).alias("qtd_status"),
        F.min("data_consulta").alias("primeira_consulta"),
        F.max("data_consulta").alias("ultima_consulta"),
        F.count_if(F.col("payload_bruto").isNull()).alias("qtd_sem_payload"),
        F.count_if(F.col("payload_bruto").isNotNull() & ~parses).alias("qtd_payload_invalido"),
    )


# --------------------------------------------------------------------------- dashboard


def case_kpis(cases: DataFrame, clients: DataFrame) -> DataFrame:
    """Case count and newest update per client, plus one overall row with null client."""
    joined = cases.join(clients.select(F.col("id").alias("cliente_id"), F.col("nome").alias("cliente_nome")),
                        "cliente_id")
    measures = [F.count(F.lit(1)).alias("qtd_processos"), F.max("ultima_atualizacao").alias("ultima_atualizacao")]
    per_client = joined.groupBy("cliente_id", "cliente_nome").agg(*measures)
    overall = joined.agg(*measures).select(
        F.lit(None).cast("bigint").alias("cliente_id"), F.lit(None).cast("string").alias("cliente_nome"),
        "qtd_processos", "ultima_atualizacao",
    )
    return per_client.unionByName(overall)


def area_rules(keywords: DataFrame) -> DataFrame:
    """Usable rows of a keyword table (``prioridade``, ``palavra_chave``, ``area``), with outer blanks taken off.

    Rows without a keyword or an area are left out.
    """
    trimmed = keywords.select("prioridade", strip_blanks("palavra_chave").alias("palavra_chave"), strip_blanks("area").alias("area"))
    return trimmed.filter((F.length("palavra_chave") > 0) & (F.length("area") > 0))


def classify_area(cases: DataFrame, keywords: DataFrame, other: str = OTHER_AREA) -> DataFrame:
    """Legal area of each case, from the keywords found in its class name.

    Of several keywords the one of the smallest priority counts, then the first
    in the alphabet. Upper case makes no difference, accents do. A case without
    a class name has no area; one with no keyword in its name is ``other``.

    Keywords are looked for once per different class name, as many cases share one.
    """
    names = cases.select("classe_nome").filter(F.col("classe_nome").isNotNull()).distinct()
    found = names.join(area_rules(keywords), F.lower("classe_nome").contains(F.lower("palavra_chave")), "left")
    areas = found.groupBy("classe_nome").agg(F.min(F.when(F.col("area").isNotNull(), F.struct(
        "prioridade", "palavra_chave", "area")))["area"].alias("area"))
    return cases.join(areas.select("classe_nome", F.coalesce("area", F.lit(other)).alias("area")), "classe_nome", "left").select(
        "id", "numero_processo", "classe_nome", "area")
