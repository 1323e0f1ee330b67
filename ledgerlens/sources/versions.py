"""Published versions of a ledger: what is current, and how a change becomes current.

A ledger folder may hold versions. Each names the Parquet tables that make up the ledger and the
accounts deleted from it, so a change writes only its own rows: new rows are further parts of a
table, and deletions are a list of ids that readers leave out. Ids are never given twice, so a
deleted id stays deleted. A version appears through one rename; until then readers see the one
before it, and a reader that has begun keeps the version it began with.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import list_dir, path_exists, read_text

VERSIONS = "ledger_versions"
CONTENTS = "contents.json"
COMMIT_MARKER = "_LEDGER_COMMITTED"
ACCOUNT_COLUMNS = {"users": "id", "trades": "user_id", "fiat_transactions": "user_id"}


@dataclass(frozen=True)
class Version:
    """One published state of a ledger.

    ``parts`` lists the stored tables behind each ledger table, ``deleted`` the tables of deleted
    account ids, ``requests`` those of the requests carried out so far; ``rows`` counts each
    ledger table's rows and ``highest`` has the highest id ever given in it.
    """

    number: int
    parts: dict[str, list[str]]
    deleted: list[str] = field(default_factory=list)
    requests: list[str] = field(default_factory=list)
    rows: dict[str, int] = field(default_factory=dict)
    highest: dict[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(self.__dict__)


def version_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{VERSIONS}/{number:08d}"


@lru_cache(maxsize=64)
def _contents(spark: SparkSession, path: str) -> Version:
    """The contents of a committed version, which never change."""
    return Version(**json.loads(read_text(spark, f"{path}/{CONTENTS}")))


def current_version(spark: SparkSession, root: str) -> Version | None:
    """The newest committed version of the ledger at ``root``; None for a plain folder of tables."""
    base = f"{root.rstrip('/')}/{VERSIONS}"
    for name in reversed([n for n in list_dir(spark, base) if n.isdigit()]):
        if path_exists(spark, f"{base}/{name}/{COMMIT_MARKER}"):
            return _contents(spark, f"{base}/{name}")
    return None


def changes(before: Version, after: Version) -> tuple[dict[str, list[str]], list[str]]:
    """What a later version adds: the new parts of each table, and the new lists of deleted account ids."""
    parts = {name: [p for p in paths if p not in before.parts[name]] for name, paths in after.parts.items()}
    return parts, [path for path in after.deleted if path not in before.deleted]


def without_deleted(spark: SparkSession, version: Version, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` of a ledger table without those of accounts that the version has deleted."""
    from ledgerlens.operators.common import bounded_broadcast

    column = ACCOUNT_COLUMNS.get(name)
    if column is None or not version.deleted:
        return rows
    gone = spark.read.schema("id long").parquet(*version.deleted).withColumnRenamed("id", column)
    return rows.join(bounded_broadcast(gone), column, "left_anti").select(*rows.columns)
