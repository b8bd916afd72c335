"""Erase what the service holds about given phone numbers.

The message log and both request tables are published without the rows of
these numbers, and the outbox without the notices and replies to them, all in
one commit (see ``plans.commits``): readers never meet a number that is gone from one
table and still in another.  The numbers reach tasks as rows of a table and in
encrypted form, so neither plans nor the event log name them.  Deleting the
files of earlier versions is left to whoever keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions import crypto
from docketflow.plans.commits import commit, stage

ERASED = "source string, id bigint"


def _ciphers(spark: SparkSession, phones: DataFrame, passphrases: list[str]) -> DataFrame:
    """The forms in which the request tables store the numbers.  The cipher is
    deterministic, so a stored phone decrypts to a number exactly if it is one of them."""
    valid = phones.filter(F.col("phone").rlike(crypto.PHONE_PATTERN))
    forms = F.array(*[crypto.legacy_encrypt(F.col("phone"), p, spark) for p in passphrases])
    return valid.select(F.explode(forms).alias("cipher")).distinct()


def erase_phones(spark: SparkSession, messages: DataFrame, reminders: DataFrame, queued: DataFrame,
                 outbox: DataFrame, phones: list[str], passphrases: list[str], store: str) -> DataFrame:
    """Publish messages, reminders, queued and outbox under ``store`` without all rows
    of the numbers; returns source and id of each erased message or request.

    ``passphrases`` are those under which requests may be stored.  Phones that are null
    or don't decrypt stay, as do all other rows, repeated ones included.
    """
    listed = spark.createDataFrame([(phone,) for phone in set(phones)], "phone string")
    ciphers = _ciphers(spark, listed, passphrases)
    sealed = lambda rows, how: rows.join(ciphers, F.lower(rows["phone"]) == ciphers["cipher"], how)
    gone = [messages.join(listed, "phone", "left_semi").select(F.lit("messages").alias("source"), F.col("msg_id").alias("id")),
            sealed(reminders, "left_semi").select(F.lit("reminders").alias("source"), F.col("reminder_id").alias("id")),
            sealed(queued, "left_semi").select(F.lit("queued").alias("source"), F.col("queued_id").alias("id"))]
    folder, erased = stage(gone[0].unionByName(gone[1]).unionByName(gone[2]).distinct(), store, "erased")
    # Replies in the outbox name the message they answer.
    noted = erased.select(F.when(F.col("source") == "messages", "dialog").otherwise(F.col("source")).alias("source"),
                          F.col("id").alias("source_id"))
    kept = {"messages": messages.join(listed, "phone", "left_anti"), "reminders": sealed(reminders, "left_anti"),
            "queued": sealed(queued, "left_anti"),
            "outbox": outbox.join(noted, ["source", "source_id"], "left_anti").select(*outbox.columns)}
    tables = {name: stage(rows.select(*columns), store, name)[0] for (name, rows), columns in
              zip(kept.items(), (messages.columns, reminders.columns, queued.columns, outbox.columns))}
    commit(spark, store, added={"erased": folder}, replaced=tables)
    return erased
