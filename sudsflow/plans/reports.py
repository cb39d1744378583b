"""Reports over the silver and gold tables.

All are grouped aggregations with map-side partial aggregation, so a store
holding a large share of the sales is reduced before any shuffle.  Per-group
rankings (top customers) use ``row_number`` with a limit, which Spark plans as a
partial ``WindowGroupLimit`` ahead of the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sudsflow.functions.dates import parse_dmy_timestamp, strict_dmy_date
from sudsflow.functions.numbers import grouped_money
from sudsflow.operators.versions import latest_per_key
from sudsflow.plans import gold, silver
from sudsflow.plans import raw as rawjobs
from sudsflow.plans.rules import REVIEW_LABEL
from sudsflow.sources import landing
from sudsflow.sources.pos import (
    is_identified_customer,
    parse_sale,
    sale_time_utc,
    settlement_key_from_request,
)
from sudsflow.sources.tables import CATEGORY_TAXONOMY, LANDING_LINES, read_table

SUCCESS = "SUCESSO"
FAILURE = "FALHA"
# Sales history of the business: the calendar that per-weekday averages divide by.
SALES_PERIOD = (dt.date(2024, 4, 1), dt.date(2025, 12, 31))
RFM_AS_OF = dt.date(2026, 1, 1)


def _month(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def _successful(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("status") == SUCCESS)


def _identified(sales: DataFrame) -> DataFrame:
    return _successful(sales).where(is_identified_customer(F.col("cpfcliente")))


# ------------------------------------------------------------------ sales


def store_daily_revenue(latest_sales: DataFrame) -> DataFrame:
    gross = F.sum("valor")
    list_gross = F.sum("valorsemdesconto")
    return (
        _successful(latest_sales)
        .groupBy("idlavanderia", F.to_date("data").alias("sale_date"))
        .agg(F.count("*").alias("sales"), gross.alias("gross"), list_gross.alias("list_gross"))
        .withColumn("discount", F.col("list_gross") - F.col("gross"))
    )


def machine_daily_cycles(cycles: DataFrame) -> DataFrame:
    return (
        _successful(cycles)
        .groupBy(
            "idlavanderia",
            F.upper(F.trim("maquina")).alias("machine"),
            F.upper(F.trim("tiposervico")).alias("service"),
            F.to_date("data").alias("cycle_date"),
        )
        .agg(F.count("*").alias("cycles"))
    )


def store_machine_utilisation(cycles: DataFrame, machines: DataFrame) -> DataFrame:
    """Cycles of each machine per hour of day, relative to an even share among its store's machines.

    A cycle belongs to the machine that ever carried its name and service in its store (the
    smallest id, should several fit). Machines that stand idle in an hour in which their store
    is busy are listed with 0; cycles of no known machine count for the store only.
    """
    store = F.col("idlavanderia").cast("bigint").alias("idlavanderia")
    labels = ["idlavanderia", "name", "service"]
    hourly = (
        _successful(cycles)
        .where(F.col("data").isNotNull())
        .groupBy(store, F.lower(F.trim("maquina")).alias("name"), F.lower(F.trim("tiposervico")).alias("service"), F.hour("data").alias("hour"))
        .agg(F.count("*").alias("n"))
    )
    known = machines.where(F.col("idlavanderia").isNotNull() & F.col("id").isNotNull())
    by_label = known.groupBy(store, F.lower(F.trim("nome")).alias("name"), F.lower(F.trim("tipo")).alias("service")).agg(
        F.min("id").alias("cd_maquina")
    )
    own = hourly.join(by_label, labels).groupBy("idlavanderia", "cd_maquina", "hour").agg(F.sum("n").alias("cycles"))
    fleet = known.select(store, F.col("id").alias("cd_maquina")).distinct()
    sizes = fleet.groupBy("idlavanderia").agg(F.count("*").alias("store_machines"))
    busy = hourly.groupBy("idlavanderia", "hour").agg(F.sum("n").alias("store_cycles")).join(sizes, "idlavanderia")
    listed = fleet.join(busy, "idlavanderia").join(own, ["idlavanderia", "cd_maquina", "hour"], "left")
    used = F.coalesce("cycles", F.lit(0))
    return listed.select(
        "idlavanderia",
        "cd_maquina",
        "hour",
        used.alias("cycles"),
        "store_machines",
        "store_cycles",
        (used * F.col("store_machines") / F.col("store_cycles")).alias("relative_load"),
    )


def payment_mix_by_store(latest_sales: DataFrame) -> DataFrame:
    brand = F.upper(F.trim("bandeiracartao"))
    mix = (
        _successful(latest_sales)
        .groupBy(
            "idlavanderia",
            _month("data").alias("month"),
            F.coalesce(F.upper(F.trim("tipopagamento")), F.lit("UNKNOWN")).alias("payment"),
            F.when(brand != "", brand).alias("brand"),
        )
        .agg(F.count("*").alias("sales"), F.sum("valor").alias("gross"))
    )
    total = F.sum("gross").over(Window.partitionBy("idlavanderia", "month"))
    return mix.withColumn("share", F.when(total != 0, F.col("gross") / total))


def sale_failure_rates(latest_sales: DataFrame) -> DataFrame:
    keys = ["idlavanderia", "month"]
    sales = latest_sales.withColumn("month", _month("data"))
    attempts = sales.groupBy(*keys).agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status") == FAILURE).alias("failures")
    )
    codes = (
        sales.where((F.col("status") == FAILURE) & F.col("coderro").isNotNull() & (F.col("coderro") != ""))
        .groupBy(*keys, "coderro")
        .agg(F.count("*").alias("n"))
        .groupBy(*keys)
        .agg(F.min_by("coderro", F.struct(-F.col("n"), F.col("coderro"))).alias("top_error"))
    )
    return attempts.join(codes, keys, "left").select(
        *keys, "attempts", "failures", (F.col("failures") / F.col("attempts")).alias("failure_rate"), "top_error"
    )


def coupon_voucher_usage(latest_sales: DataFrame) -> DataFrame:
    codes = F.array(
        F.struct(F.lit("cupom").alias("kind"), F.col("cupom").alias("value")),
        F.struct(F.lit("voucher").alias("kind"), F.col("voucher").alias("value")),
    )
    used = _successful(latest_sales).select(
        F.explode(codes).alias("c"), "cpfcliente", "valor", "valorsemdesconto"
    ).select(F.col("c.kind").alias("kind"), F.upper(F.trim("c.value")).alias("code"), "cpfcliente", "valor", "valorsemdesconto")
    used = used.where(F.col("code").isNotNull() & (F.col("code") != ""))
    customer = F.when(F.col("cpfcliente").isNotNull() & (F.col("cpfcliente") != "00000000000"), F.col("cpfcliente"))
    return used.groupBy("kind", "code").agg(
        F.count("*").alias("uses"),
        F.count_distinct(customer).alias("customers"),
        F.sum(F.col("valorsemdesconto") - F.col("valor")).alias("discount"),
    )


def customer_monthly_cohorts(latest_sales: DataFrame) -> DataFrame:
    months = _identified(latest_sales).groupBy("cpfcliente").agg(F.collect_set(_month("data")).alias("months"))
    activity = months.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("activity_month")
    )
    counts = activity.groupBy("cohort_month", "activity_month").agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("activity_month") == F.col("cohort_month"), F.col("customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size).select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_rfm(latest_sales: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    last = F.max(F.to_date("data"))
    return (
        _identified(latest_sales)
        .groupBy("cpfcliente")
        .agg(
            last.alias("last_sale"),
            F.count("*").alias("frequency"),
            F.sum("valor").alias("monetary"),
            F.count_distinct("idlavanderia").alias("stores"),
        )
        .select(
            "cpfcliente",
            "last_sale",
            F.datediff(F.lit(as_of), F.col("last_sale")).alias("recency_days"),
            "frequency",
            "monetary",
            "stores",
        )
    )


def _iso_weekday(c: Column) -> Column:
    return F.weekday(c) + 1


def hourly_store_load(latest_sales: DataFrame, period: tuple[dt.date, dt.date] = SALES_PERIOD) -> DataFrame:
    counts = (
        _successful(latest_sales)
        .groupBy("idlavanderia", _iso_weekday("data").alias("weekday"), F.hour("data").alias("hour"))
        .agg(F.count("*").alias("sales"))
    )
    spark = latest_sales.sparkSession
    calendar = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(period[0]), F.lit(period[1]))).alias("d"))
        .groupBy(_iso_weekday("d").alias("weekday"))
        .agg(F.count("*").alias("days"))
    )
    return counts.join(F.broadcast(calendar), "weekday", "left").select(
        "idlavanderia", "weekday", "hour", "sales", (F.col("sales") / F.col("days")).alias("avg_sales")
    )


def top_customers_by_store(latest_sales: DataFrame, n: int = 10) -> DataFrame:
    spend = _identified(latest_sales).groupBy("idlavanderia", "cpfcliente").agg(
        F.sum("valor").alias("spend"), F.count("*").alias("sales")
    )
    rank = F.row_number().over(
        Window.partitionBy("idlavanderia").orderBy(F.col("spend").desc_nulls_last(), F.col("cpfcliente"))
    )
    return spend.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "idlavanderia", "rank", "cpfcliente", "spend", "sales"
    )


def approx_distinct_customers(latest_sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct customers per store and month from mergeable HLL sketches (exact for small counts)."""
    return (
        _identified(latest_sales)
        .groupBy("idlavanderia", _month("data").alias("month"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("cpfcliente", lg_config_k)).alias("customers_approx"),
            F.count("*").alias("sales"),
        )
    )


def approx_ticket_quantiles(latest_sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("valor", [0.5, 0.9, 0.99], accuracy)
    return (
        _successful(latest_sales)
        .where(F.col("valor").isNotNull())
        .groupBy("idlavanderia")
        .agg(F.count("*").alias("sales"), q.alias("q"))
        .select("idlavanderia", "sales", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def sale_revisions(raw_pos: DataFrame) -> DataFrame:
    s = parse_sale("payload")
    rows = rawjobs.raw_entity(raw_pos, "vendas").select(
        s["idVenda"].try_cast("bigint").alias("idvenda"), s["status"].alias("status"), *rawjobs.POS_ORDER
    )
    order = F.struct(*[F.col(c) for c in rawjobs.POS_ORDER])
    return (
        rows.groupBy("idvenda")
        .agg(
            F.count("*").cast("int").alias("versions"),
            F.min_by("status", order).alias("first_status"),
            F.max_by("status", order).alias("last_status"),
            F.min_by("timestampextraction", order).alias("first_seen"),
            F.max_by("timestampextraction", order).alias("last_seen"),
        )
        .where(F.col("versions") > 1)
    )


def late_sale_arrivals(raw_pos: DataFrame, late_hours: int = 48) -> DataFrame:
    s = parse_sale("payload")
    rows = rawjobs.raw_entity(raw_pos, "vendas").select(
        s["idLavanderia"].try_cast("int").alias("idlavanderia"), sale_time_utc(s).alias("utc"), "timestampextraction"
    )
    lag = F.timestamp_diff("MICROSECOND", F.col("utc"), F.col("timestampextraction")) / F.lit(3_600_000_000.0)
    return (
        rows.select("idlavanderia", _month(F.col("utc") - F.expr("INTERVAL 3 HOURS")).alias("month"), lag.alias("lag"))
        .groupBy("idlavanderia", "month")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("lag") > late_hours).alias("late_records"),
            F.max("lag").alias("max_lag_hours"),
        )
    )


# ------------------------------------------------------------------ receivables


def latest_instalments(records: DataFrame) -> DataFrame:
    """One receivable record per (receivable id, instalment): the last one exported."""
    return latest_per_key(records, ["stone_id", "no_da_parcela"], [F.col("last_file"), F.col("last_line")])


def acquirer_fee_rates(records: DataFrame) -> DataFrame:
    inst = latest_instalments(records).select(
        "bandeira",
        "produto",
        _month(parse_dmy_timestamp("data_da_venda")).alias("month"),
        grouped_money("valor_bruto", "double").alias("gross"),
        grouped_money("desconto_de_mdr", "double").alias("mdr"),
    )
    agg = (
        inst.where(F.col("gross").isNotNull() & F.col("mdr").isNotNull())
        .groupBy("bandeira", "produto", "month")
        .agg(F.count("*").alias("instalments"), F.sum("gross").alias("gross"), (-F.sum("mdr")).alias("fees"))
    )
    return agg.withColumn("fee_rate", F.when(F.col("gross") != 0, F.col("fees") / F.col("gross")))


def settlement_cash_calendar(records: DataFrame) -> DataFrame:
    return (
        latest_instalments(records)
        .groupBy(strict_dmy_date("data_de_vencimento").alias("due_date"), "ultimo_status")
        .agg(
            F.count("*").alias("instalments"),
            F.sum(grouped_money("valor_bruto", "double")).alias("gross"),
            F.sum(grouped_money("valor_liquido", "double")).alias("net"),
        )
    )


def unmatched_settlements(latest_sales: DataFrame, receivables: DataFrame) -> DataFrame:
    """Card sales without a receivable and receivables without a card sale."""
    card = _successful(latest_sales).where(F.upper(F.trim("tipopagamento")) == "TEF")
    key = settlement_key_from_request(F.col("requisicao"))
    # keys no receivable can have, spread by sale id, for sales that cannot match
    salted = F.when(key.isNull() | (key == ""), F.concat(F.lit("~"), F.col("idvenda").cast("string"))).otherwise(key)
    s = card.select(
        salted.alias("k"),
        F.col("idvenda").cast("string").alias("s_ref"),
        F.col("valor").alias("s_amount"),
        F.to_date("data").alias("s_date"),
    )
    r = receivables.select(
        F.col("stoneid").cast("string").alias("k"),
        F.col("valorbruto").alias("r_amount"),
        F.to_date("datavenda").alias("r_date"),
    )
    both = s.join(r.withColumn("_r", F.lit(True)), "k", "full_outer")
    is_sale = F.col("s_ref").isNotNull() & F.col("_r").isNull()
    is_receivable = F.col("s_ref").isNull() & F.col("_r").isNotNull()
    return both.where(is_sale | is_receivable).select(
        F.when(is_sale, "sale").otherwise("receivable").alias("side"),
        F.when(is_sale, F.col("s_ref")).otherwise(F.col("k")).alias("ref"),
        F.when(is_sale, F.col("s_amount")).otherwise(F.col("r_amount")).alias("amount"),
        F.when(is_sale, F.col("s_date")).otherwise(F.col("r_date")).alias("ref_date"),
    )


# ------------------------------------------------------------------ ledger and cards


def monthly_ledger_by_category(ledger: DataFrame, taxonomy: DataFrame) -> DataFrame:
    tax = taxonomy.select(F.col("cd_descricao").alias("cd_detalhetransacao"), "ds_grupo", "descricao")
    return (
        ledger.join(F.broadcast(tax), "cd_detalhetransacao", "left")
        .groupBy(_month("dt_transacao").alias("month"), "cd_banco", "ds_grupo", "descricao", "fl_debito")
        .agg(F.count("*").alias("entries"), F.sum("vl_transacao").cast("decimal(24,2)").alias("amount"))
    )


def card_invoice_totals(card_fact: DataFrame) -> DataFrame:
    return card_fact.groupBy("dt_fatura", "ds_portador", "nr_cartao").agg(
        F.count("*").alias("purchases"),
        F.sum("vl_transacao").alias("total"),
        F.count_if(F.col("vl_transacao") < 0).alias("refunds"),
        F.count_if(F.col("fl_parcelado")).alias("instalment_purchases"),
    )


def card_instalment_outlook(card_fact: DataFrame) -> DataFrame:
    open_plans = card_fact.where(F.col("fl_parcelado") & (F.col("nr_parcela") < F.col("nr_totalparcelas")))
    ahead = open_plans.select(
        "ds_portador",
        "dt_fatura",
        "nr_parcela",
        "vl_transacao",
        F.explode(F.sequence(F.col("nr_parcela") + 1, F.col("nr_totalparcelas"))).alias("k"),
    )
    return (
        ahead.select(
            "ds_portador",
            F.add_months(F.trunc("dt_fatura", "month"), F.col("k") - F.col("nr_parcela")).alias("invoice_month"),
            "vl_transacao",
        )
        .groupBy("ds_portador", "invoice_month")
        .agg(F.count("*").alias("instalments"), F.sum("vl_transacao").alias("amount"))
    )


def review_queue(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Categorised entries that ended in the review category."""
    cols = ["cd_transacao", "dt_transacao", F.col("vl_transacao").cast("double").alias("vl_transacao"), "texto_busca"]
    return (
        ledger.where(F.col("category") == REVIEW_LABEL)
        .select(F.lit("ledger").alias("source"), *cols)
        .unionByName(cards.where(F.col("category") == REVIEW_LABEL).select(F.lit("card").alias("source"), *cols))
    )


def daily_cash_flow(entries: DataFrame) -> DataFrame:
    """Net cash movement per bank and day with the running total since the first statement day.

    ``entries`` are ledger entries with their signed amount ``vl_liquido``, not the published
    fact, whose repeated taxonomy labels would count a movement twice.  Days are
    aggregated first, so the running window sees one row per bank and day.
    """
    amount = F.col("vl_liquido")
    side = lambda sign: F.coalesce(F.sum(F.when(sign * amount > 0, sign * amount)), F.lit(0)).cast("double")
    per_day = entries.groupBy("ds_banco", F.col("dt_transacao").alias("day")).agg(
        F.count("*").alias("entries"), side(1).alias("credits"), side(-1).alias("debits"), F.sum(amount).cast("double").alias("net")
    )
    running = Window.partitionBy("ds_banco").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("running_net", F.sum("net").over(running))


CARD_DEPOSIT_LABEL = "Crédito de Maquininha"


def payout_reconciliation(records: DataFrame, ledger: DataFrame, label: str = CARD_DEPOSIT_LABEL) -> DataFrame:
    """What the card acquirer reports as paid each day, what reached the accounts, and the balance still open.

    ``ledger`` has categorised entries with their signed amount ``vl_liquido``.
    """
    money = "decimal(18,2)"
    paid = latest_instalments(records).where("ultimo_status = 'Pago'").select(
        parse_dmy_timestamp("data_do_ultimo_status").cast("date").alias("day"), grouped_money("valor_liquido", money).alias("paid"), F.lit(0).cast(money).alias("deposited")
    )
    deposited = ledger.where(F.col("category") == label).select(F.col("dt_transacao").alias("day"), F.lit(0).cast(money).alias("paid"), F.col("vl_liquido").cast(money).alias("deposited"))
    both = paid.where("day is not null and paid is not null").unionByName(deposited)
    days = both.groupBy("day").agg(F.sum("paid").cast(money).alias("paid"), F.sum("deposited").cast(money).alias("deposited"))
    # one row for each day, so a single window holds them
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("open_balance", F.sum(F.col("paid") - F.col("deposited")).over(so_far).cast(money))


def monthly_cycle_costs(ledger: DataFrame, cards: DataFrame, taxonomy: DataFrame, cycles: DataFrame) -> DataFrame:
    """Cost of a machine cycle by month and cost category; refunds lower it."""
    money = "decimal(18,2)"
    costs = taxonomy.where("fl_custociclo").select(F.col("descricao").alias("category")).distinct()
    month = lambda date: F.trunc(date, "month").alias("month")
    spent = ledger.select(month("dt_transacao"), "category", (-F.col("vl_liquido")).cast(money).alias("cost"))
    bought = cards.select(month("dt_fatura"), "category", F.coalesce(F.col("vl_transacao").cast(money), F.lit(0)).cast(money).alias("cost"))
    entries = spent.unionByName(bought).where("month is not null").join(costs, "category", "left_semi")
    totals = entries.groupBy("month", F.col("category").alias("descricao")).agg(F.count("*").alias("entries"), F.sum("cost").cast(money).alias("cost"))
    runs = cycles.where("status = 'SUCESSO'").groupBy(month("data")).agg(F.count("*").alias("cycles"))
    joined = totals.join(runs, "month", "left").withColumn("cycles", F.coalesce("cycles", F.lit(0)))
    return joined.withColumn("cost_per_cycle", F.when(F.col("cycles") > 0, F.col("cost").cast("double") / F.col("cycles")))


# ------------------------------------------------------------------ entry points over a data folder


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_sales_latest(spark, folder)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return rawjobs.receivable_records(read_table(spark, folder, LANDING_LINES))


def store_daily_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return store_daily_revenue(_latest(spark, folder))


def machine_daily_cycles_query(spark: SparkSession, folder: str) -> DataFrame:
    return machine_daily_cycles(silver.silver_cycles(spark, folder))


def store_machine_utilisation_query(spark: SparkSession, folder: str) -> DataFrame:
    return store_machine_utilisation(silver.silver_cycles(spark, folder), silver.silver_machines(spark, folder))


def payment_mix_by_store_query(spark: SparkSession, folder: str) -> DataFrame:
    return payment_mix_by_store(_latest(spark, folder))


def sale_failure_rates_query(spark: SparkSession, folder: str) -> DataFrame:
    return sale_failure_rates(_latest(spark, folder))


def acquirer_fee_rates_query(spark: SparkSession, folder: str) -> DataFrame:
    return acquirer_fee_rates(_records(spark, folder))


def monthly_ledger_by_category_query(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_ledger_by_category(gold.gold_ledger(spark, folder), read_table(spark, folder, CATEGORY_TAXONOMY))


def card_invoice_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    return card_invoice_totals(gold.gold_card_purchases(spark, folder))


def review_queue_query(spark: SparkSession, folder: str) -> DataFrame:
    return review_queue(gold.categorised_ledger(spark, folder), gold.categorised_cards(spark, folder))


def coupon_voucher_usage_query(spark: SparkSession, folder: str) -> DataFrame:
    return coupon_voucher_usage(_latest(spark, folder))


def customer_monthly_cohorts_query(spark: SparkSession, folder: str) -> DataFrame:
    return customer_monthly_cohorts(_latest(spark, folder))


def customer_rfm_query(spark: SparkSession, folder: str) -> DataFrame:
    return customer_rfm(_latest(spark, folder))


def hourly_store_load_query(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_store_load(_latest(spark, folder))


def settlement_cash_calendar_query(spark: SparkSession, folder: str) -> DataFrame:
    return settlement_cash_calendar(_records(spark, folder))


def card_instalment_outlook_query(spark: SparkSession, folder: str) -> DataFrame:
    return card_instalment_outlook(gold.gold_card_purchases(spark, folder))


def unmatched_settlements_query(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_settlements(_latest(spark, folder), silver.silver_receivables(spark, folder))


def sale_revisions_query(spark: SparkSession, folder: str) -> DataFrame:
    return sale_revisions(rawjobs.pos_raw(spark, folder))


def late_sale_arrivals_query(spark: SparkSession, folder: str) -> DataFrame:
    return late_sale_arrivals(rawjobs.pos_raw(spark, folder))


def top_customers_by_store_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers_by_store(_latest(spark, folder))


def approx_distinct_customers_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers(_latest(spark, folder))


def daily_cash_flow_query(spark: SparkSession, folder: str) -> DataFrame:
    return daily_cash_flow(gold.ledger_entries_query(spark, folder, with_net=True))


def approx_ticket_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ticket_quantiles(_latest(spark, folder))


# ------------------------------------------------------------------ receivable history


def receivable_steps(records: DataFrame) -> DataFrame:
    """Statuses that each receivable instalment went through, in the order of the exports.

    ``records`` are parsed export lines. Neighbouring lines with the same status form one
    step; a status that returns later opens a new one.
    """
    instalment = Window.partitionBy("stone_id", "no_da_parcela")
    by_line = instalment.orderBy("file_name", "line_no")
    opens = (F.row_number().over(by_line) == 1) | ~F.col("ultimo_status").eqNullSafe(F.lag("ultimo_status").over(by_line))
    numbered = records.withColumn("_opens", opens.cast("int")).withColumn("step_no", F.sum("_opens").over(by_line).cast("int"))
    start = F.min_by(F.struct("ultimo_status", "data_do_ultimo_status", "file_name"), F.struct("file_name", "line_no"))
    steps = numbered.groupBy("stone_id", "no_da_parcela", "step_no").agg(start.alias("start"), F.max("file_name").alias("last_file"))
    return steps.select(
        "stone_id",
        "no_da_parcela",
        "step_no",
        F.col("start.ultimo_status").alias("ultimo_status"),
        F.lag("start.ultimo_status").over(instalment.orderBy("step_no")).alias("previous_status"),
        parse_dmy_timestamp(F.col("start.data_do_ultimo_status")).alias("status_at"),
        F.col("start.file_name").alias("first_file"),
        "last_file",
    )


def receivable_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence of statuses per receivable instalment across the acquirer's exports."""
    return receivable_steps(landing.receivable_records(read_table(spark, folder, LANDING_LINES)))


def payout_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    return payout_reconciliation(_records(spark, folder), gold.categorised_ledger(spark, folder, with_net=True))


def monthly_cycle_costs_query(spark: SparkSession, folder: str) -> DataFrame:
    taxonomy = read_table(spark, folder, CATEGORY_TAXONOMY)
    return monthly_cycle_costs(gold.categorised_ledger(spark, folder, with_net=True), gold.categorised_cards(spark, folder), taxonomy, silver.silver_cycles(spark, folder))
