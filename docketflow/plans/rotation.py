"""Phone key rotation as a new version of both request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions import crypto


def rotate_table(spark: SparkSession, table: DataFrame, id_col: str, old_passphrase: str,
                 new_key: bytes, folder: str) -> None:
    """Write ``folder/table`` with phones re-encrypted under ``new_key`` and
    ``folder/quarantine`` with the ids whose phone could not be opened
    (their rows keep the old text so nothing is lost)."""
    plain = crypto.legacy_decrypt(F.col("phone"), old_passphrase, spark)
    opened = table.withColumn("_plain", plain)
    rotated = opened.withColumn(
        "phone", F.when(F.col("_plain").isNotNull(),
                        crypto.gcm_encrypt(F.col("_plain"), new_key, spark))
        .otherwise(F.col("phone"))).withColumn("rotated", F.col("_plain").isNotNull())
    rotated.drop("_plain").write.mode("overwrite").parquet(f"{folder}/table")
    written = spark.read.parquet(f"{folder}/table")
    (written.filter(~F.col("rotated")).select(id_col, F.col("phone").isNull().alias("missing"))
     .write.mode("overwrite").parquet(f"{folder}/quarantine"))
