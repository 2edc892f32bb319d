"""Named jobs over a folder of tables.

Every function here takes ``(spark, data_dir)``: ``data_dir`` holds the
Parquet tables ``price_bars``, ``bar_file_lines``, ``strategy_configs`` (and
``instruments``).  Each returns a DataFrame; jobs that also write tables put
them under ``barflow.session.tables_root(spark)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import SERIES
from barflow.functions.columns import VALUE_COLS, rsi_zone
from barflow.operators import indicators, series
from barflow.plans import backtest
from barflow.session import configure, source_key, table_path
from barflow.sources import feed


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def current(spark: SparkSession, data_dir: str, timeframe: str | None = None) -> DataFrame:
    """Current bars of the feed in ``data_dir``, optionally of one timeframe only.

    Series are independent, so a timeframe filter is applied to the raw feed,
    where it reaches the Parquet scan.
    """
    configure(spark)
    raw = spark.read.parquet(_table(data_dir, "price_bars"))
    if timeframe is not None:
        raw = raw.filter(F.col("timeframe") == timeframe)
    return feed.current_bars(raw)


# ---------------------------------------------------------------- feed jobs

def quarantine_bad_bars(spark, data_dir):
    return feed.quarantine_bad_bars(spark.read.parquet(_table(data_dir, "price_bars")))


def merge_bar_corrections(spark, data_dir):
    from barflow.sources import store
    return store.merge_feed(spark, spark.read.parquet(_table(data_dir, "price_bars")),
                            table_path(spark, "current_bars", source_key(data_dir)))


def ingest_bar_feed(spark, data_dir):
    from barflow.sources import store
    return store.ingest_feed(spark, spark.read.parquet(_table(data_dir, "price_bars")),
                             table_path(spark, "bar_history"), table_path(spark, "quarantine"))


def resample_bars(spark, data_dir):
    """One-minute, five-minute, hourly and daily bars from every series of shorter bars."""
    from barflow.operators.resample import resample
    return resample(current(spark, data_dir))


def missing_bars(spark, data_dir):
    """Stretches in which the market of a series traded, but the series has no valid bar."""
    from barflow.operators import gaps
    return gaps.missing_bars(current(spark, data_dir), spark.read.parquet(_table(data_dir, "instruments")))


def correlated_series(spark, data_dir):
    """For every series, the ten others whose returns follow it most closely."""
    from barflow.plans import correlations
    return correlations.correlated_series(current(spark, data_dir))


def entry_rule_test(spark, data_dir):
    """Per entry rule and series, whether the rule's signals do better than shifted ones."""
    from barflow.plans import rule_shifts
    from barflow.session import cut_lineage
    return rule_shifts.entry_rule_test(cut_lineage(series.rsi_prepared(current(spark, data_dir))))


# ---------------------------------------------------------------- indicators

def rsi(spark, data_dir, window: int = 14):
    out = indicators.with_indicators(current(spark, data_dir), rsi_window=window)
    return out.select(*SERIES, "seq", "ts", "close", "rsi")


def sma(spark, data_dir, short: int = 5, long: int = 21):
    out = indicators.with_indicators(current(spark, data_dir), sma=(short, long))
    return out.select(*SERIES, "seq", "ts", "close", f"sma_{short}", f"sma_{long}")


def sma_regime(spark, data_dir, short: int = 5, long: int = 21):
    out = indicators.with_indicators(current(spark, data_dir), regime=(short, long))
    return out.filter(F.col("regime").isNotNull()).select(*SERIES, "seq", "ts", "regime")


def signal_sma_cross(spark, data_dir, short: int = 5, long: int = 21):
    out = indicators.with_indicators(current(spark, data_dir), regime=(short, long),
                                     keep_block=True)
    out = indicators.with_cross_signal(out)
    return out.filter(F.col("cross")).select(*SERIES, "seq", "ts", "close")


def rsi_zones(spark, data_dir, lower: float = 30.0, upper: float = 70.0):
    out = indicators.with_indicators(current(spark, data_dir), rsi_window=14)
    return out.select(*SERIES, "seq", "ts", "rsi", rsi_zone(F.col("rsi"), lower, upper)
                      .alias("zone"))


def signal_bullish_bar(spark, data_dir):
    return (current(spark, data_dir).filter(F.col("close") > F.col("open"))
            .select(*SERIES, "seq", "ts", "open", "close"))


def signal_rsi_oversold(spark, data_dir, threshold: float = 30.0):
    return rsi(spark, data_dir).filter(F.col("rsi") < threshold)


def lag_features(spark, data_dir):
    out = indicators.with_indicators(current(spark, data_dir), lags=(1, 2, 3))
    return out.select(*SERIES, "seq", "ts", "close", "lag_1", "lag_2", "lag_3")


def lead_target(spark, data_dir, horizon: int = 5):
    out = indicators.with_indicators(current(spark, data_dir), leads=(horizon,))
    return out.select(*SERIES, "seq", "ts", "close", F.col(f"lead_{horizon}").alias("lead_5"))


def drop_incomplete(spark, data_dir):
    out = series.drop_incomplete(current(spark, data_dir))
    return out.select(*SERIES, "seq", "ts", *VALUE_COLS)


def head_bars(spark, data_dir, n: int = 5):
    return series.head_bars(current(spark, data_dir), n).select(
        *SERIES, "seq", "ts", "open", "close")


def first_bar_state(spark, data_dir):
    return series.first_bar_state(series.sma_prepared(current(spark, data_dir)))


# ---------------------------------------------------------------- backtests

def prepared_for(rule: str, bars: DataFrame, rsi_window: int = 14, short: int = 5,
                 long: int = 21) -> DataFrame:
    if rule == "sma_cross":
        return series.sma_prepared(bars, rsi_window=rsi_window, short=short, long=long)
    return series.rsi_prepared(bars, rsi_window=rsi_window)


def run_default(spark, bars: DataFrame, rule: str) -> dict[str, DataFrame]:
    prepared = backtest.with_params(prepared_for(rule, bars), **backtest.DEFAULTS[rule])
    return backtest.run(prepared, rule)


def _write_run(spark, name: str, result: dict[str, DataFrame]) -> DataFrame:
    """Commit the lots and equity tables of a run; return the lots as written."""
    from barflow.sources import store
    lots_path = store.commit(result["lots"], table_path(spark, "backtests", name, "lots"))
    store.commit(result["equity"], table_path(spark, "backtests", name, "equity"))
    return spark.read.parquet(lots_path)


def strategy_bullish_bar(spark, data_dir):
    return _write_run(spark, "bullish_bar", run_default(spark, current(spark, data_dir),
                                                        "bullish_bar"))


def strategy_rsi(spark, data_dir):
    return _write_run(spark, "rsi_oversold", run_default(spark, current(spark, data_dir),
                                                         "rsi_oversold"))


def strategy_sma_cross(spark, data_dir):
    return _write_run(spark, "sma_cross", run_default(spark, current(spark, data_dir),
                                                      "sma_cross"))


# ---------------------------------------------------------------- ledger steps
# These expose each step of a backtest on its own, over current bars and the
# RSI-oversold signal, with unlimited cash.

def _rsi_bars(spark, data_dir) -> DataFrame:
    return indicators.with_indicators(current(spark, data_dir), rsi_window=14)


def _candidate_lots(bars: DataFrame, shares=40, stop=0.95, take=1.05) -> DataFrame:
    from barflow.operators import ledger
    return ledger.bracket_lots(bars.filter(F.col("rsi") < 30.0), shares, stop, take)


def bracket_lots(spark, data_dir):
    return _candidate_lots(_rsi_bars(spark, data_dir))


def _exits(spark, data_dir):
    """Bars with RSI (materialised once: the exit search, lots and curve all read them) and
    every candidate lot with its exit."""
    from barflow.operators import ledger
    from barflow.session import cut_lineage
    bars = cut_lineage(_rsi_bars(spark, data_dir).select(*SERIES, "seq", "ts", "close", "rsi"))
    return bars, ledger.first_touch_exit(_candidate_lots(bars), bars)


def first_touch_exit(spark, data_dir):
    _, lots = _exits(spark, data_dir)
    return lots.select(*SERIES, "entry_seq", "entry_price", "shares", "exit_seq", "exit_ts",
                       "exit_price", "exit_reason")


def commission_amounts(spark, data_dir, rate: float = 0.00125):
    from barflow.operators import ledger
    _, lots = _exits(spark, data_dir)
    return ledger.commission_amounts(lots, rate).select(*SERIES, "entry_seq", "cost", "proceeds")


def net_flows(spark, data_dir, rate: float = 0.00125):
    from barflow.operators import ledger
    _, lots = _exits(spark, data_dir)
    return ledger.net_flows(ledger.commission_amounts(lots, rate))


def _unlimited_curve(spark, data_dir, initial: float = 1_000_000.0, rate: float = 0.00125):
    from barflow.operators import ledger
    bars, lots = _exits(spark, data_dir)
    flows = ledger.net_flows(ledger.commission_amounts(lots, rate))
    curve = ledger.account_curve(bars.select(*SERIES, "seq", "ts", "close"), flows, SERIES,
                                 initial, with_lots_only=True)
    return curve


def running_cash(spark, data_dir, initial: float = 1_000_000.0):
    return _unlimited_curve(spark, data_dir, initial).select(*SERIES, "seq", "ts", "cash")


def open_exposure(spark, data_dir):
    return _unlimited_curve(spark, data_dir).select(*SERIES, "seq", "open_lots", "open_shares",
                                                    "position_value")


def equity_curve(spark, data_dir, initial: float = 1_000_000.0):
    from barflow.operators import ledger
    curve = _unlimited_curve(spark, data_dir, initial)
    seeds = ledger.seed_rows(curve.filter(F.col("seq") == 1).select(*SERIES), SERIES, initial,
                             curve.schema["ts"].dataType)
    cols = [*SERIES, "seq", "ts", "cash", "open_lots", "position_value", "equity"]
    return curve.select(*cols).unionByName(seeds.select(*cols))


def affordable_lots(spark, data_dir, initial: float = 20_000.0, rate: float = 0.00125):
    bars = backtest.with_params(_rsi_bars(spark, data_dir), shares=40, initial_cash=initial,
                                commission_rate=rate, stop_loss=0.95, take_profit=1.05,
                                rsi_threshold=30.0)
    cands = backtest.run(bars, "rsi_oversold")["candidates"]
    admitted = F.col("admitted")
    return cands.select(*SERIES, "entry_seq", "admitted",
                        F.when(admitted, F.col("exit_seq")).alias("exit_seq"),
                        F.when(admitted, F.col("exit_price")).alias("exit_price"), "cash_after")


def portfolio_backtest(spark, data_dir, initial: float | None = None):
    """The RSI rule over the whole market, with one account per timeframe and quote currency.

    Returns every signal bar with the account's decision, and writes the accounts' equity.
    """
    from barflow.plans import portfolio
    from barflow.sources import store
    settings = backtest.DEFAULTS["rsi_oversold"]
    instruments = spark.read.parquet(_table(data_dir, "instruments"))
    run = portfolio.backtest(
        series.rsi_prepared(current(spark, data_dir)), portfolio.symbol_currencies(instruments),
        F.col("rsi") < settings["rsi_threshold"], initial or settings["initial_cash"], settings["shares"],
        settings["commission_rate"], settings["stop_loss"], settings["take_profit"])
    store.commit(run["equity"], table_path(spark, "backtests", "portfolio", "equity"))
    exits = [F.when(F.col("admitted"), F.col(c)).alias(c)
             for c in ("exit_seq", "exit_ts", "exit_price", "exit_reason")]
    return run["candidates"].select("currency", *SERIES, "entry_seq", "entry_ts", "entry_price",
                                    "admitted", *exits, "cash_after")


# ---------------------------------------------------------------- strategy reports

def _default_runs(spark, bars: DataFrame) -> dict[str, dict[str, DataFrame]]:
    base = series.rsi_prepared(bars)
    out = {}
    for rule in backtest.RULES:
        prepared = (series.sma_from_prepared(base) if rule == "sma_cross" else base)
        out[rule] = backtest.run(backtest.with_params(prepared, **backtest.DEFAULTS[rule]), rule)
    return out


def strategy_equity_curves(spark, data_dir):
    runs = _default_runs(spark, current(spark, data_dir))
    parts = [r["equity"].select(F.lit(rule).alias("strategy"), *SERIES, "seq", "ts", "cash",
                                "open_lots", "position_value", "equity")
             for rule, r in runs.items()]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    path = table_path(spark, "backtests", "default_equity")
    from barflow.sources import store
    return spark.read.parquet(store.commit(out, path, cluster_by=("strategy",))).select(
        "strategy", *SERIES, "seq", "ts", "cash", "open_lots", "position_value", "equity")


def compare_strategies(spark, data_dir):
    runs = _default_runs(spark, current(spark, data_dir))
    finals = [r["summary"].select(*SERIES, F.lit(rule).alias("strategy"), "final_equity")
              for rule, r in runs.items()]
    allf = finals[0].unionByName(finals[1]).unionByName(finals[2])
    wide = allf.groupBy(*SERIES).pivot("strategy", list(backtest.RULES)).agg(
        F.first("final_equity"))
    # Strategies in alphabetical order; a later one wins only if strictly better.
    ranked = F.array(*[F.struct(F.col(r).alias("v"), F.lit(r).alias("s"))
                       for r in sorted(backtest.RULES)])
    pick = F.aggregate(F.filter(ranked, lambda e: e["v"].isNotNull()),
                       F.lit(None).cast("struct<v:double,s:string>"),
                       lambda acc, e: F.when(acc.isNull() | (e["v"] > acc["v"]), e)
                       .otherwise(acc))
    return wide.select(*SERIES, *backtest.RULES, pick["s"].alias("best"))


def equity_drawdowns(spark, data_dir):
    """Largest peak-to-trough fall of every default strategy's equity curve per series.

    Reads the committed equity curves of ``strategy_equity_curves`` (seed row
    included), so the backtests run once and the drawdown scan starts from a
    written table.
    """
    from barflow.operators import performance
    curves = strategy_equity_curves(spark, data_dir)
    return performance.drawdowns(curves, ["strategy", *SERIES]).select(
        "strategy", *SERIES, *performance.DRAWDOWN_COLS)


def trade_returns(spark, data_dir):
    """Per default strategy and series: closed lots, win rate, holding bars and returns.

    Returns are after commission on both legs: (proceeds - cost) / cost.
    """
    from barflow.operators import performance
    from barflow.operators import ledger
    runs = _default_runs(spark, current(spark, data_dir))
    parts = [ledger.commission_amounts(r["lots"], backtest.DEFAULTS[rule]["commission_rate"])
             .withColumn("strategy", F.lit(rule)) for rule, r in runs.items()]
    lots = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return performance.return_summary(performance.lot_returns(lots), ["strategy", *SERIES])


# ---------------------------------------------------------------- CSV exports

def _lines(spark, data_dir) -> DataFrame:
    return spark.read.parquet(_table(data_dir, "bar_file_lines"))


def read_bars_csv(spark, data_dir):
    """Parse every export; lines that do not bind to their header go to a reject table."""
    from barflow.sources import csv_export, store
    lines = _lines(spark, data_dir)
    store.commit(csv_export.rejected_lines(lines), table_path(spark, "csv_rejects"))
    return csv_export.parse_lines(lines)


def csv_rejected_lines(spark, data_dir):
    from barflow.sources import csv_export
    return csv_export.rejected_lines(_lines(spark, data_dir))


def read_timeframes(spark, data_dir):
    from barflow.sources import csv_export
    return csv_export.pooled_series(csv_export.parse_lines(_lines(spark, data_dir)))


CSV_VALUE_COLS = ("open", "high", "low", "close", "volume")


def technical_backtest_job(spark, data_dir, timeframe: str = "1h"):
    """Hourly CSV exports -> RSI and means -> three default rules -> one row per account.

    Writes the CSV rejects, the indicator table and each rule's lots and equity.
    """
    from barflow.sources import csv_export, store
    lines = _lines(spark, data_dir)
    store.commit(csv_export.rejected_lines(lines), table_path(spark, "csv_rejects"))
    bars = csv_export.pooled_series(csv_export.parse_lines(lines)).filter(
        F.col("timeframe") == timeframe)
    ind = indicators.with_indicators(bars, rsi_window=14, sma=(5, 21))
    store.commit(ind, table_path(spark, "indicators", timeframe))
    from barflow.session import cut_lineage
    base = cut_lineage(series.rsi_prepared(bars, subset=CSV_VALUE_COLS))
    summaries = []
    for rule in backtest.RULES:
        prepared = series.sma_from_prepared(base) if rule == "sma_cross" else base
        res = backtest.run(backtest.with_params(prepared, **backtest.DEFAULTS[rule]), rule)
        store.commit(res["lots"], table_path(spark, "backtests", f"csv_{timeframe}_{rule}", "lots"))
        store.commit(res["equity"], table_path(spark, "backtests", f"csv_{timeframe}_{rule}",
                                               "equity"))
        summaries.append(res["summary"].select(F.lit(rule).alias("strategy"), *SERIES, "entries",
                                               "exits", "refused", "final_equity"))
    return summaries[0].unionByName(summaries[1]).unionByName(summaries[2])


# ---------------------------------------------------------------- direction models

MODEL_TIMEFRAME = "5m"
MODEL_SIDE = "short"


def _timeframe_bars(spark, data_dir, timeframe: str = MODEL_TIMEFRAME) -> DataFrame:
    return current(spark, data_dir, timeframe)


def direction_dataset(spark, data_dir, timeframe: str = MODEL_TIMEFRAME, side: str = MODEL_SIDE):
    from barflow.operators import features
    return features.direction_dataset(_timeframe_bars(spark, data_dir, timeframe), side).select(
        *features.EXAMPLE_COLS)


def label_long(spark, data_dir):
    from barflow.operators import features
    return features.label_rows(current(spark, data_dir), "long")


def label_short(spark, data_dir):
    from barflow.operators import features
    return features.label_rows(current(spark, data_dir), "short")


def chronological_split(spark, data_dir, gap: int = 0):
    from barflow.operators import features
    ex = features.direction_dataset(_timeframe_bars(spark, data_dir), MODEL_SIDE, gap=gap)
    return features.split_bounds(ex)


def feature_matrix(spark, data_dir):
    from barflow.operators import features
    return features.feature_array(direction_dataset(spark, data_dir))


def threshold_scores(spark, data_dir, cutoff: float = 0.5):
    from barflow.operators import features
    ex = features.direction_dataset(_timeframe_bars(spark, data_dir), MODEL_SIDE, with_rsi=True)
    return features.rule_scores(ex, cutoff)


def binary_f1(spark, data_dir):
    from barflow.operators import features
    ex = features.direction_dataset(_timeframe_bars(spark, data_dir), MODEL_SIDE, with_rsi=True)
    pred = features.rule_scores(ex.filter(F.col("split") == "test"))
    return features.confusion(pred).select(*SERIES, "tp", "fp", "fn", "tn", "f1")


class ModelData:
    """Train and test rows of a direction dataset, checkpointed and cached once."""

    def __init__(self, examples: DataFrame):
        from barflow.session import cut_lineage
        ex = cut_lineage(examples)
        self.train = ex.filter(F.col("split") == "train").cache()
        self.test = ex.filter(F.col("split") == "test").cache()
        self.n_train = self.train.count()
        self.n_test = self.test.count()

    def report(self, spark, f1: float) -> DataFrame:
        return spark.createDataFrame([(self.n_train, self.n_test, float(f1))],
                                     "n_train bigint, n_test bigint, f1 double")


def _model_data(spark, data_dir, timeframe: str = MODEL_TIMEFRAME,
                side: str = MODEL_SIDE) -> ModelData:
    from barflow.operators import features
    return ModelData(features.direction_dataset(_timeframe_bars(spark, data_dir, timeframe), side))


def _fit(spark, data_dir, family: str, params: dict) -> DataFrame:
    from barflow.plans import models
    md = _model_data(spark, data_dir)
    f1, _ = models.fit_and_score(family, params, md.train, md.test, md.n_train)
    return md.report(spark, f1)


def fit_logistic(spark, data_dir, C: float = 1.0, fit_intercept: bool = True,
                 l1_ratio: float = 0.0):
    return _fit(spark, data_dir, "logistic",
                {"C": C, "fit_intercept": str(fit_intercept).lower(), "l1_ratio": l1_ratio})


def fit_svm_linear(spark, data_dir, C: float = 1.0):
    return _fit(spark, data_dir, "svm", {"C": C, "kernel": "linear"})


def fit_svm_rbf(spark, data_dir, C: float = 1.0, gamma: float = 0.01, components: int = 256):
    return _fit(spark, data_dir, "svm", {"C": C, "kernel": "rbf", "gamma": gamma,
                                         "components": components})


def fit_svm_poly(spark, data_dir, C: float = 1.0, gamma: float = 0.01):
    return _fit(spark, data_dir, "svm", {"C": C, "kernel": "poly", "gamma": gamma})


def fit_svm_sigmoid(spark, data_dir, C: float = 1.0, gamma: float = 1e-4):
    return _fit(spark, data_dir, "svm", {"C": C, "kernel": "sigmoid", "gamma": gamma})


def fit_boosted_trees(spark, data_dir, max_depth: int = 6, learning_rate: float = 0.3,
                      gamma: float = 0.0, max_leaves: int = 64):
    return _fit(spark, data_dir, "boosting",
                {"booster": "gbtree", "max_depth": max_depth, "learning_rate": learning_rate,
                 "gamma": gamma, "max_leaves": max_leaves})


def fit_boosted_linear(spark, data_dir, reg_alpha: float = 0.0, reg_lambda: float = 1.0):
    return _fit(spark, data_dir, "boosting",
                {"booster": "gblinear", "reg_alpha": reg_alpha, "reg_lambda": reg_lambda})


def _tune(spark, data_dir, family: str, seed: int = 42, md: ModelData | None = None,
          name: str | None = None) -> DataFrame:
    from barflow.plans import models
    from barflow.sources import store
    md = md or _model_data(spark, data_dir)
    trials = models.tune(spark, family, md.train, md.test, md.n_train, seed=seed)
    path = store.commit(trials, table_path(spark, "trials", name or family))
    return spark.read.parquet(path)


def tune_logistic(spark, data_dir):
    return _tune(spark, data_dir, "logistic")


def tune_svm(spark, data_dir):
    return _tune(spark, data_dir, "svm")


def tune_boosting(spark, data_dir):
    return _tune(spark, data_dir, "boosting")


def best_trial(spark, data_dir):
    from barflow.plans import models
    md = _model_data(spark, data_dir)
    parts = [_tune(spark, data_dir, fam, md=md) for fam in models.FAMILIES]
    return models.best_trial(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def model_path(spark, family: str, timeframe: str, side: str, source: str = "") -> str:
    return table_path(spark, "models", source, f"{family}_{timeframe}_{side}")


def publish_model(spark, model, root: str) -> str:
    """Save to a new folder under ``root``; readers see it once it is complete."""
    from barflow.sources import store
    path = f"{root}/model-{uuid.uuid4().hex[:12]}"
    model.write().save(path)
    store.commit(spark.createDataFrame([(path,)], "path string"), f"{root}/published")
    return path


def published_model(spark, root: str) -> str | None:
    """Where the last complete model under ``root`` lies, if there is one."""
    from barflow.sources import store
    published = store.latest(spark, f"{root}/published")
    return None if published is None else published.first()["path"]


def train_best(spark, bars: DataFrame, family: str = "svm", side: str = MODEL_SIDE,
               timeframe: str = MODEL_TIMEFRAME, seed: int = 42, n_trials: int | None = None,
               source: str = ""):
    """Dataset, search, refit of the winner on the same rows, report and save.

    Returns (report DataFrame, fitted model, ModelData, saved path).
    """
    from barflow.operators import features
    from barflow.plans import models
    from barflow.sources import store
    md = ModelData(features.direction_dataset(bars.filter(F.col("timeframe") == timeframe), side))
    trials = models.tune(spark, family, md.train, md.test, md.n_train, n_trials, seed)
    trials_path = store.commit(trials, table_path(spark, "trials", f"{family}_{timeframe}_{side}"))
    best = models.best_trial(spark.read.parquet(trials_path)).first()
    params = dict(best["params"])
    f1, model = models.fit_and_score(family, params, md.train, md.test, md.n_train)
    path = publish_model(spark, model, model_path(spark, family, timeframe, side, source))
    report = spark.createDataFrame(
        [(family, side, int(best["trial_id"]), params, md.n_train, md.n_test, float(f1))],
        "family string, side string, trial_id int, params map<string,string>, "
        "n_train bigint, n_test bigint, f1 double")
    return report, model, md, path


def train_best_model(spark, data_dir, family: str = "svm", side: str = MODEL_SIDE):
    return train_best(spark, _timeframe_bars(spark, data_dir), family, side,
                      source=source_key(data_dir))[0]


def save_model(spark, data_dir, family: str = "svm"):
    """Save the tuned model, reload it and count test rows whose prediction changed."""
    from pyspark.ml import PipelineModel
    _, model, md, path = train_best(spark, _timeframe_bars(spark, data_dir), family,
                                    source=source_key(data_dir))
    reloaded = PipelineModel.load(path)
    keys = [*SERIES, "ts"]
    a = model.transform(md.test).select(*keys, F.col("prediction").alias("_a"))
    b = reloaded.transform(md.test).select(*keys, F.col("prediction").alias("_b"))
    diff = a.join(b, keys, "full").filter(~F.col("_a").eqNullSafe(F.col("_b"))).count()
    return spark.createDataFrame([(path, family, diff)], "path string, family string, "
                                                         "mismatches bigint")


def score_examples(spark, data_dir, family: str = "svm"):
    from barflow.plans import models
    _, model, md, _ = train_best(spark, _timeframe_bars(spark, data_dir), family,
                                 source=source_key(data_dir))
    return models.scored(model, md.test).select(*SERIES, "ts", "label", "score", "prediction")


def score_saved_model(spark, data_dir, family: str = "svm", side: str = MODEL_SIDE,
                      timeframe: str = MODEL_TIMEFRAME):
    """Score every example of the timeframe, the latest bars included, with the saved model.

    Trains and saves the model first when none is saved yet.
    """
    from pyspark.ml import PipelineModel
    from barflow.operators import features
    path = published_model(spark, model_path(spark, family, timeframe, side, source_key(data_dir)))
    cur = current(spark, data_dir, timeframe)
    if path is None:
        *_, path = train_best(spark, cur, family, side, timeframe, source=source_key(data_dir))
    model = PipelineModel.load(path)
    ex = features.direction_dataset(cur.filter(F.col("timeframe") == timeframe), side,
                                    require_lead=False)
    return model.transform(ex).select(*SERIES, "ts", "prediction")


def backtest_direction_model(spark, data_dir, timeframe: str = MODEL_TIMEFRAME, side: str = "long"):
    """Train a model for every series on its past, then trade the period after it.

    Writes the models, with each series' winning trial and its F1.  The account is that
    of the RSI rule, buying where the model predicts a rise.
    """
    from barflow.plans import models, series_models
    from barflow.session import written
    from barflow.sources import store
    examples, traded = series_models.periods(current(spark, data_dir, timeframe), side)
    fitted = series_models.train(examples, models.sample_trials(spark, "svm"))
    path = store.commit(fitted, table_path(spark, "models", source_key(data_dir), f"series_{timeframe}_{side}"))
    rows = written(series_models.predict(traded, spark.read.parquet(path)), "predicted-rows")
    first = rows.groupBy(*SERIES).agg(F.min("seq").alias("_first"))
    bars = rows.join(first, list(SERIES)).withColumn("seq", F.col("seq") - F.col("_first") + 1).drop("_first")
    settings = dict(backtest.DEFAULTS["rsi_oversold"], rsi_threshold=None)
    run = backtest.run(backtest.with_params(bars, **settings), backtest.PREDICTED)
    return run["equity"].filter("seq > 0").join(rows.select(*SERIES, "ts", "close", "prediction"), [*SERIES, "ts"]).select(
        *SERIES, "ts", "close", "prediction", "cash", "open_lots", "equity")


def direction_model_job(spark, data_dir, timeframe: str = MODEL_TIMEFRAME):
    """Five-minute CSV exports -> short-side dataset -> SVM search -> refit, report, save."""
    from barflow.sources import csv_export, store
    lines = _lines(spark, data_dir)
    store.commit(csv_export.rejected_lines(lines), table_path(spark, "csv_rejects"))
    bars = csv_export.pooled_series(csv_export.parse_lines(lines))
    from barflow.operators import features
    md = ModelData(features.direction_dataset(bars.filter(F.col("timeframe") == timeframe),
                                              MODEL_SIDE, subset=CSV_VALUE_COLS))
    from barflow.plans import models
    trials = models.tune(spark, "svm", md.train, md.test, md.n_train)
    trials_path = store.commit(trials, table_path(spark, "trials", f"csv_svm_{timeframe}_short"))
    best = models.best_trial(spark.read.parquet(trials_path)).first()
    params = dict(best["params"])
    f1, model = models.fit_and_score("svm", params, md.train, md.test, md.n_train)
    publish_model(spark, model, table_path(spark, "models", source_key(data_dir),
                                           f"csv_svm_{timeframe}_short"))
    return spark.createDataFrame(
        [("svm", MODEL_SIDE, int(best["trial_id"]), params, md.n_train, md.n_test, float(f1))],
        "family string, side string, trial_id int, params map<string,string>, "
        "n_train bigint, n_test bigint, f1 double")


# ---------------------------------------------------------------- stored configurations

def rsi_base(bars, rsi_window):
    return series.rsi_prepared(bars, rsi_window=rsi_window)


def backtest_configs(spark, data_dir):
    """Every stored configuration on every matching series: one summary row per account.

    Writes the lots and equity tables partitioned by config_id; each run commits a
    complete new snapshot, so a rerun replaces earlier output instead of adding to it.
    """
    return run_stored_configs(spark, data_dir)[0]


def run_stored_configs(spark, data_dir) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run every stored configuration; return the summary, and lots and equity as written."""
    from barflow.sources import store
    configs = spark.read.parquet(_table(data_dir, "strategy_configs"))
    res = backtest.run_configs(current(spark, data_dir), configs, rsi_base)
    lots, equity = (store.commit_parted(res[name], table_path(spark, "backtests", "configs", name),
                                        "config_id") for name in ("lots", "equity"))
    summary = res["summary"].select("config_id", *SERIES, "entries", "exits", "refused",
                                    "open_lots", "final_cash", "final_equity")
    return summary, lots, equity


def select_strategy_configs(spark, data_dir):
    """For every series, the configuration that did best in training and its result afterwards."""
    from barflow.plans import selection
    return selection.select_configs(current(spark, data_dir),
                                    spark.read.parquet(_table(data_dir, "strategy_configs")), rsi_base)


def config_performance(spark, data_dir):
    """Every stored configuration's account: its largest drawdown and its trade returns.

    Runs the configuration backtests once, then reads their committed equity
    and lots tables: drawdowns come from the equity curve, returns from the lots
    with each configuration's own commission rate.  Accounts without lots get
    zero counts and null return statistics.
    """
    from barflow.operators import ledger, performance
    keys = list(backtest.CONFIG_KEYS)
    summary, lots, equity = run_stored_configs(spark, data_dir)
    rates = spark.read.parquet(_table(data_dir, "strategy_configs")).select(
        "config_id", F.col("commission_rate").alias("_rate"))
    lots = ledger.commission_amounts(lots.join(rates, "config_id"), F.col("_rate"))
    returns = performance.return_summary(performance.lot_returns(lots), keys)
    falls = performance.drawdowns(equity, keys)
    out = falls.join(returns, keys, "left")
    counts = ("closed_lots", "open_lots", "wins", "take_exits", "stop_exits")
    return out.select(
        *keys, "peak_seq", "trough_seq", "recovery_seq", "peak_equity", "trough_equity",
        "max_drawdown", "max_drawdown_pct",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        "win_rate", "avg_holding_bars", "avg_return", "best_return", "worst_return",
        F.coalesce("total_pnl", F.lit(0.0)).alias("total_pnl"))
