"""Runnable inventory jobs: each takes a session and the folder of input tables.

The star schema is built in dependency order: dimensions are written first and
read back, so surrogate keys are fixed before any fact refers to them. In a
warehouse that outlives a run, ``refresh_dimensions`` maintains them, so that a
room or medicine keeps its key from run to run.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session
from tributary.functions.parsing import ntz
from tributary.operators.maintenance import require_valid
from tributary.plans import inventory as inv
from tributary.sources.tables import publish, published, read_table, replace_table

NOW = "2026-07-01 00:00:00"
SECOND_LOAD = "2026-07-02 00:00:00"
AS_OF = "2026-07-01"
# Master rows created before these instants make up the first dimension loads.
ROOMS_FIRST_LOAD_BEFORE = "2025-06-01 00:00:00"
MEDICINES_FIRST_LOAD_BEFORE = "2025-07-01 00:00:00"


@dataclass
class Star:
    """Inputs and stored dimensions of one star-schema build."""

    folder: str
    movements: DataFrame
    lots: DataFrame
    limits: DataFrame
    dim_room: DataFrame
    dim_product: DataFrame
    dim_lot: DataFrame

    def weekly(self, now: str = NOW) -> DataFrame:
        return inv.build_weekly_fact(self.movements, self.dim_room, self.dim_product, self.dim_lot,
                                     self.limits, ntz(now))

    def current(self, now: str = NOW) -> DataFrame:
        return inv.build_current_stock(self.movements, self.lots, self.dim_room, self.dim_product,
                                       self.dim_lot, self.limits, ntz(now))


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_star(spark: SparkSession, data_dir: str, now: str = NOW) -> Star:
    """Read the raw inventory tables and store the room, medicine and lot dimensions."""
    session.prepare(spark)
    session.cut_shuffles(spark)
    folder = session.run_folder(spark, "star")
    rooms = read_table(spark, data_dir, "stock_rooms")
    medicines = read_table(spark, data_dir, "medicines")
    lots = read_table(spark, data_dir, "stock_lots")
    dim_room = _stored(spark, inv.build_dim_room(rooms, None, ntz(now)), f"{folder}/dim_sala")
    dim_product = _stored(spark, inv.build_dim_product(medicines, None, ntz(now)), f"{folder}/dim_medicamento")
    dim_lot = _stored(spark, inv.build_dim_lot(lots, ntz(now)), f"{folder}/dim_lote")
    return Star(
        folder=folder,
        movements=read_table(spark, data_dir, "stock_movements"),
        lots=lots,
        limits=read_table(spark, data_dir, "monthly_limits"),
        dim_room=dim_room,
        dim_product=dim_product,
        dim_lot=dim_lot,
    )


#: Dimensions that are kept from run to run, with the master table each follows.
KEPT_DIMENSIONS = {
    "dim_sala": ("stock_rooms", inv.build_dim_room),
    "dim_medicamento": ("medicines", inv.build_dim_product),
    "dim_cliente": ("pharmacy_customers", inv.build_dim_client),
}


def refresh_dimensions(spark: SparkSession, masters: Mapping[str, DataFrame], lots: DataFrame, movements: DataFrame,
                       warehouse: str, now: str) -> dict[str, DataFrame]:
    """Bring the dimensions stored in ``warehouse`` up to date, and return them by name.

    Rooms, medicines and customers are upserted from those of their master
    tables that ``masters`` holds: keys and creation times stay, nothing is
    deleted. Lots and the calendar of the ledger's weeks are replaced. An empty
    source leaves its dimension as it is. Conflicting rows of one lot fail the
    refresh before anything is written.
    """
    rebuilt = {"dim_lote": inv.build_dim_lot(lots, ntz(now)), "dim_tempo": inv.build_dim_time(movements, ntz(now))}
    dims = {}
    for name, dim in rebuilt.items():
        stored = published(spark, f"{warehouse}/{name}")
        dims[name] = stored if stored is not None and dim.isEmpty() else publish(dim, f"{warehouse}/{name}")
    for name, (master, build) in KEPT_DIMENSIONS.items():
        if master in masters:
            stored = published(spark, f"{warehouse}/{name}")
            changed = stored is None or not masters[master].isEmpty()
            dims[name] = publish(build(masters[master], stored, ntz(now)), f"{warehouse}/{name}") if changed else stored
    return dims


def stored_star(spark: SparkSession, data_dir: str, warehouse: str, movements: DataFrame, now: str = NOW) -> Star:
    """A star schema over ``movements``, whose dimensions are kept in ``warehouse``."""
    session.cut_shuffles(spark)
    lots = read_table(spark, data_dir, "stock_lots")
    masters = {name: read_table(spark, data_dir, name) for name in ("stock_rooms", "medicines")}
    dims = refresh_dimensions(spark, masters, lots, movements, warehouse, now)
    return Star(session.run_folder(spark, "star"), movements, lots, read_table(spark, data_dir, "monthly_limits"),
                dims["dim_sala"], dims["dim_medicamento"], dims["dim_lote"])


def dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dimensions of a warehouse after two refreshes a day apart, the first of them with the older master rows."""
    session.prepare(spark)
    warehouse = session.run_folder(spark, "warehouse")
    masters = {name: read_table(spark, data_dir, name) for name, _ in KEPT_DIMENSIONS.values()}
    first_before = {"stock_rooms": ROOMS_FIRST_LOAD_BEFORE, "medicines": MEDICINES_FIRST_LOAD_BEFORE,
                    "pharmacy_customers": ROOMS_FIRST_LOAD_BEFORE}
    older = {name: rows.filter(F.col("createdt") < ntz(first_before[name])) for name, rows in masters.items()}
    lots, movements = read_table(spark, data_dir, "stock_lots"), read_table(spark, data_dir, "stock_movements")
    refresh_dimensions(spark, older, lots, movements, warehouse, NOW)
    return inv.list_dimensions(refresh_dimensions(spark, masters, lots, movements, warehouse, SECOND_LOAD))


def _two_loads(spark: SparkSession, raw: DataFrame, first_before: str, build, name: str) -> DataFrame:
    session.prepare(spark)
    folder = session.run_folder(spark, name)
    first = _stored(spark, build(raw.filter(F.col("createdt") < ntz(first_before)), None, ntz(NOW)), f"{folder}/load-1")
    return _stored(spark, build(raw, first, ntz(SECOND_LOAD)), f"{folder}/load-2")


def build_dim_sala(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the room dimension into an empty target."""
    session.prepare(spark)
    folder = session.run_folder(spark, "dim_sala")
    return _stored(spark, inv.build_dim_room(read_table(spark, data_dir, "stock_rooms"), None, ntz(NOW)), folder)


def upsert_dim_sala(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room dimension after a first load of the older rows and an upsert of all rows."""
    rooms = read_table(spark, data_dir, "stock_rooms")
    return _two_loads(spark, rooms, ROOMS_FIRST_LOAD_BEFORE, inv.build_dim_room, "dim_sala")


def build_dim_medicamento(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the medicine dimension into an empty target."""
    session.prepare(spark)
    folder = session.run_folder(spark, "dim_medicamento")
    return _stored(spark, inv.build_dim_product(read_table(spark, data_dir, "medicines"), None, ntz(NOW)), folder)


def upsert_dim_medicamento(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medicine dimension after a first load of the older rows and an upsert of all rows."""
    medicines = read_table(spark, data_dir, "medicines")
    return _two_loads(spark, medicines, MEDICINES_FIRST_LOAD_BEFORE, inv.build_dim_product, "dim_medicamento")


def build_dim_lote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot dimension rebuilt in full; the stored table is kept when the source is empty."""
    session.prepare(spark)
    folder = session.run_folder(spark, "dim_lote")
    dim = inv.build_dim_lot(read_table(spark, data_dir, "stock_lots"), ntz(NOW))
    replace_table(dim, folder, keep_if_empty=True)
    return spark.read.schema(dim.schema).parquet(folder)


def build_dim_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension of the observed ledger weeks, in date order."""
    session.prepare(spark)
    folder = session.run_folder(spark, "dim_tempo")
    dim = inv.build_dim_time(read_table(spark, data_dir, "stock_movements"), ntz(NOW))
    replace_table(dim, folder)
    return spark.read.parquet(folder).orderBy("semana_referencia")


def build_fact_estoque_semanal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly stock fact, written in full."""
    star = load_star(spark, data_dir)
    return _stored(spark, star.weekly(), f"{star.folder}/fact_estoque_semanal")


def build_fact_estoque_atual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-stock snapshot, written in full."""
    star = load_star(spark, data_dir)
    return _stored(spark, star.current(), f"{star.folder}/fact_estoque_atual")


def publish_alerts(spark: SparkSession, star: Star, as_of: str = AS_OF, now: str = NOW) -> DataFrame:
    """Write both stock facts and then the alerts of one star schema; returns the alerts."""
    weekly = _stored(spark, star.weekly(now), f"{star.folder}/fact_estoque_semanal")
    current = _stored(spark, star.current(now), f"{star.folder}/fact_estoque_atual")
    alerts = inv.build_alerts(current, weekly, star.dim_lot, as_of, ntz(now))
    inv.check_alerts(alerts)
    path = f"{star.folder}/fact_alerta_estoque"
    alerts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_fact_alerta_estoque(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock alerts of the current-stock rows as of the first of July 2026."""
    return publish_alerts(spark, load_star(spark, data_dir))


def alert_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows per level, largest first."""
    return inv.alert_summary(publish_alerts(spark, load_star(spark, data_dir)))


def trailing_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly outflow per pair over the last 28 days of the weekly fact."""
    return inv.trailing_demand(load_star(spark, data_dir).weekly(), AS_OF)


def movement_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger grains holding more than one row, before the weekly fact keeps one."""
    session.prepare(spark)
    return inv.grain_conflicts(read_table(spark, data_dir, "stock_movements"))


def abc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC classes of medicines by outflow value."""
    return inv.abc_curve(load_star(spark, data_dir).weekly())


def turnover_and_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover and days of cover per pair."""
    return inv.turnover_and_cover(load_star(spark, data_dir).weekly())


def stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stockout weeks per pair."""
    return inv.stockout_rate(load_star(spark, data_dir).weekly())


def expiry_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expiry status of each current-stock row."""
    star = load_star(spark, data_dir)
    return inv.expiry_flags(star.current(), star.dim_lot, AS_OF)


def expiry_loss_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and value per lot in stock that will expire unsold."""
    star = load_star(spark, data_dir)
    weekly = _stored(spark, star.weekly(), f"{star.folder}/fact_estoque_semanal")
    return inv.expiry_losses(weekly, star.dim_lot, AS_OF)


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lots to move between rooms, so that stock sells before it expires."""
    star = load_star(spark, data_dir)
    weekly = _stored(spark, star.weekly(), f"{star.folder}/fact_estoque_semanal")
    losses = _stored(spark, inv.expiry_losses(weekly, star.dim_lot, AS_OF), f"{star.folder}/perdas_validade")
    return inv.stock_transfers(losses, inv.recent_outflow(weekly, AS_OF), AS_OF)


def stockout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells without stock per room and medicine, with the sales lost."""
    star = load_star(spark, data_dir)
    return inv.stockout_losses(star.weekly(), star.dim_product)


def ledger_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows and outflow per week that reached the weekly fact, and why the others did not."""
    star = load_star(spark, data_dir)
    return inv.ledger_audit(star.movements, star.dim_room, star.dim_product, star.dim_lot)


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonality index per medicine and calendar month."""
    return inv.seasonality_index(load_star(spark, data_dir).weekly())


def build_dim_cliente(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the customer dimension into an empty target."""
    session.prepare(spark)
    folder = session.run_folder(spark, "dim_cliente")
    dim = inv.build_dim_client(read_table(spark, data_dir, "pharmacy_customers"), None, ntz(NOW))
    require_valid(dim, not_null=["cliente_key", "cliente_id"], unique=[["cliente_id"]])
    return _stored(spark, dim, folder)
