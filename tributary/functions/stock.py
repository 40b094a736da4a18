"""Stock rules: days of cover, alert level and reason, predictability tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert levels, in the order their rules are tried.
RUPTURA = "RUPTURA"
CRITICO = "CRÍTICO"
VENCIMENTO_PROXIMO = "VENCIMENTO PRÓXIMO"
ATENCAO = "ATENÇÃO"
OK = "OK"

# Reason texts of the alert levels.
REASON_STOCKOUT = "Sem estoque disponível"
REASON_BELOW_LIMIT = "Saldo abaixo do limite mínimo ({limit} un.)"
REASON_EXPIRING = "Lote vence em {days} dias"
REASON_NEAR_LIMIT = "Saldo próximo ao limite mínimo"
REASON_HEALTHY = "Estoque saudável"

# Expiry statuses of a lot.
EXPIRED = "VENCIDO"

# Predictability tiers: upper CV bound (exclusive), tier, safety buffer in
# percent and the advice text; the last tier has no bound.
TIERS = [
    (15, "ALTA", 10, "Previsivel - manter estoque normal com 10% de margem"),
    (30, "MEDIA", 25, "Moderadamente previsivel - manter estoque com 25% de margem"),
    (50, "BAIXA", 50, "Baixa previsibilidade - manter estoque com 50% de margem"),
    (None, "MUY BAIXA", 100, "Muito imprevisivel - manter estoque com 100% de margem (dobro)"),
]


def days_of_cover(balance: Column, weekly_demand: Column, scale: int = 1, precision: int = 10) -> Column:
    """balance / weekly demand * 7, rounded half-up; null when demand is null or 0."""
    ratio = F.when(weekly_demand != 0, balance.cast("double") / weekly_demand.cast("double") * F.lit(7.0))
    return F.round(ratio, scale).cast(f"decimal({precision},{scale})")


def days_between(later: Column, earlier: Column) -> Column:
    """Signed whole days from ``earlier`` to ``later``."""
    return F.datediff(later, earlier).cast("int")


def _expiring(days_to_expiry: Column) -> Column:
    return days_to_expiry.between(1, 30)


def alert_level(balance: Column, limit: Column, days_to_expiry: Column) -> Column:
    """First matching rule; a null limit fails both limit rules, a null expiry the expiry rule."""
    return (
        F.when(balance == 0, F.lit(RUPTURA))
        .when(F.coalesce(balance <= limit, F.lit(False)), F.lit(CRITICO))
        .when(F.coalesce(_expiring(days_to_expiry), F.lit(False)), F.lit(VENCIMENTO_PROXIMO))
        .when(F.coalesce(balance <= limit * 2, F.lit(False)), F.lit(ATENCAO))
        .otherwise(F.lit(OK))
    )


def alert_reason(balance: Column, limit: Column, days_to_expiry: Column) -> Column:
    """Reason text of ``alert_level``, embedding the limit (two decimals) or the day count."""
    below_head, below_tail = REASON_BELOW_LIMIT.split("{limit}")
    exp_head, exp_tail = REASON_EXPIRING.split("{days}")
    limit_text = limit.cast("decimal(12,2)").cast("string")
    return (
        F.when(balance == 0, F.lit(REASON_STOCKOUT))
        .when(F.coalesce(balance <= limit, F.lit(False)),
              F.concat(F.lit(below_head), limit_text, F.lit(below_tail)))
        .when(F.coalesce(_expiring(days_to_expiry), F.lit(False)),
              F.concat(F.lit(exp_head), days_to_expiry.cast("string"), F.lit(exp_tail)))
        .when(F.coalesce(balance <= limit * 2, F.lit(False)), F.lit(REASON_NEAR_LIMIT))
        .otherwise(F.lit(REASON_HEALTHY))
    )


def expiry_status(days_to_expiry: Column) -> Column:
    """Expired (<= 0 days), expiring within 30 days, fine, or null without an expiry."""
    return (
        F.when(days_to_expiry.isNull(), F.lit(None).cast("string"))
        .when(days_to_expiry <= 0, F.lit(EXPIRED))
        .when(days_to_expiry <= 30, F.lit(VENCIMENTO_PROXIMO))
        .otherwise(F.lit(OK))
    )


def predictability(cv: Column) -> Column:
    """Struct (tier, buffer percent, advice) of an unrounded coefficient of variation."""
    expr = None
    for bound, name, buffer, advice in TIERS:
        value = F.struct(
            F.lit(name).alias("nivel_previsibilidade"),
            F.lit(buffer).cast("int").alias("estoque_adicional_percentual"),
            F.lit(advice).alias("recomendacao"),
        )
        if bound is None:
            expr = value if expr is None else expr.otherwise(value)
        else:
            cond = cv < F.lit(float(bound))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def money(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Round half-up to ``scale`` places and store as a decimal."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")
