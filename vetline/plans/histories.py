"""What held when: periods without a contract, and the versions of every contract.

Both follow rows of one key in time. A client or contract with a large share of all rows is
spread over many tasks (see `vetline.operators.ranges`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.functions import strict_date, trim_spaces
from vetline.operators.consecutive import with_previous
from vetline.operators.latest import latest_by
from vetline.operators.ranges import numbered, with_earlier_max, with_next
from vetline.operators.validation import field_value, record_is_valid
from vetline.sinks.buckets import BucketedTable
from vetline.spec import DEFAULT_SPEC, RecordSpec

ORDER = ["landed_at", "file_name"]


def coverage_gaps(records: DataFrame, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """(client_name, gap_start, gap_end, gap_days): the days between two terms of a client on
    which none of its contracts was in force.

    A contract counts with its latest valid record, as that record's client and term (both days
    included). Terms whose dates are not exact or not in order are left out. A gap opens where a
    term starts later than the day after all earlier starters have ended.
    """
    terms = records.filter(record_is_valid(spec)).select(
        trim_spaces("fields.contract_id").alias("contract_id"), *ORDER,
        trim_spaces("fields.client_name").alias("client_name"),
        strict_date("fields.effective_date").alias("start"),
        strict_date("fields.termination_date").alias("end"))
    latest = latest_by(terms, ["contract_id"], ORDER).filter("start <= end")
    longest = latest.groupBy("client_name", "start").agg(F.max("end").alias("end"))
    followed = with_earlier_max(longest, "client_name", ["start"], "end", "ended")
    return followed.filter(F.datediff("start", "ended") > 1).select(
        "client_name", F.date_add("ended", 1).alias("gap_start"),
        F.date_sub("start", 1).alias("gap_end"),
        (F.datediff("start", "ended") - 1).alias("gap_days"))


def contract_states(records: DataFrame, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """What each valid record says about its contract and when: (contract_id, landed_at,
    file_name) and the other fields, text without outer spaces and amounts as integers. Equal
    rows count once."""
    others = [n for n in spec.required if n != "contract_id"]
    return records.filter(record_is_valid(spec)).select(
        trim_spaces("fields.contract_id").alias("contract_id"), *ORDER,
        *(field_value(n, spec).alias(n) if n in spec.amounts
          else trim_spaces(f"fields.{n}").alias(n) for n in others)).distinct()


def contract_versions(states: DataFrame, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per version of each contract: its number, the fields, and the period in which
    they held. A state that differs from the one before opens a version; `valid_to` is NULL for
    the current one."""
    others = [n for n in spec.required if n != "contract_id"]
    followed = with_previous(states, "contract_id", [*ORDER, *others], others)
    before = F.col("previous")
    opens = followed.filter(before.isNull() | ~F.equal_null(before, F.struct(*others))).drop("previous")
    order = [*ORDER, *others]
    counted = numbered(opens, "contract_id", order, "version")
    dated = with_next(counted, "contract_id", ["version"], "landed_at", "valid_to")
    return dated.select("contract_id", "version", *others, F.col("landed_at").alias("valid_from"),
                        "valid_to")


def update_version_history(records: DataFrame, root: str, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds a batch of records to the version history below `root` and returns the history.

    Late records can split a version or join two, so the states are kept as well, and contracts
    in the buckets that the batch touches get their versions anew. Batches in any order, or
    repeated, lead to the same history as one run over all records.
    """
    spark = records.sparkSession
    states = BucketedTable(spark, f"{root}/states", "contract_id")
    history = BucketedTable(spark, f"{root}/versions", "contract_id")
    batch = contract_states(records, spec)

    def with_batch(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if old is None else old.unionByName(new).distinct()

    known = states.read(states.merge(batch, with_batch))
    if known is None:
        return contract_versions(batch, spec)
    touched = batch.select("contract_id").distinct()
    current = contract_versions(known.join(touched, "contract_id", "left_semi"), spec)

    def replaced(old: DataFrame | None, new: DataFrame) -> DataFrame:
        if old is None:
            return new
        return old.join(touched, "contract_id", "left_anti").unionByName(new)

    return history.read(history.merge(current, replaced))
