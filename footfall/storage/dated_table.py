"""Date-partitioned tables that let jobs access some partitions without listing the others."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from footfall.storage.batch_table import create_empty_df
from footfall.storage.folder import Folder, OwnedFolder

# A part either appends rows to its partition or is a full snapshot that supersedes earlier parts.
ADDED = "added"
WHOLE = "whole"


def _parse_part_number(part: str) -> int:
    return int(part.removeprefix("part=").partition("_")[0])


class DatePartitionedTable:
    """A Parquet table laid out as ``COLUMN=date/part=N_kind``, where N is the write ID.

    Each write is fully staged, then committed one date partition at a time. A retry after a
    failure only moves the remaining partitions. Dates are ISO 8601 strings.
    """

    def __init__(self, folder: Folder, schema: str, date_column: str) -> None:
        self.folder = folder.create()
        self.schema = StructType.fromDDL(schema)
        self.date_column = date_column
        self._own_parts: dict[tuple[str, str], OwnedFolder] = {}
        self._own_stage: OwnedFolder | None = None

    def dates(self) -> list[str]:
        """List the dates that have a partition."""
        return self._dates_in(self.folder)

    def parts(self, date: str, before: int | None = None) -> list[str]:
        """List a date's active parts, optionally considering only write IDs below ``before``."""
        parts = self._date(date).names("part=")
        parts = [
            part
            for part in parts
            if before is None or _parse_part_number(part) < before
        ]
        snapshot_indices = [i for i, part in enumerate(parts) if part.endswith(WHOLE)]
        return parts[max(snapshot_indices, default=0) :]

    def read(
        self, dates: Iterable[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all or the given dates, optionally considering only write IDs below ``before``."""
        dates = self.dates() if dates is None else dates
        parts = [
            self._date(date) / part
            for date in dates
            for part in self.parts(date, before)
        ]
        return self._read(parts)

    def read_added(self, dates: Iterable[str], write_id: int) -> DataFrame:
        """Read the rows that one write appended to the given date partitions."""
        parts = [self._part(date, write_id, ADDED) for date in dates]
        return self._read([part for part in parts if part.exists()])

    def append(self, df: DataFrame, write_id: int) -> None:
        """Append rows under ``write_id``, skipping work completed by an earlier attempt."""
        staging_dir = self.folder / f"_staged-{write_id}"
        if not staging_dir.exists():
            # The emptied staging directory is the commit marker while the write can be retried.
            prev_staging_dir, self._own_stage = self._own_stage, self.stage(
                df, staging_dir
            )
            if prev_staging_dir is not None:
                prev_staging_dir.remove()
        self.adopt(staging_dir, write_id, ADDED, is_own=self._is_own_stage(staging_dir))

    def compact(self, date: str, before: int) -> None:
        """Compact a date's parts with write IDs below ``before`` into a single snapshot."""
        with self.folder.draft() as temp_dir:
            staging_dir = self.stage(
                self.read([date], before).hint("rebalance"), temp_dir, [date]
            )
            self.adopt(staging_dir, before - 1, WHOLE, is_own=True)

    def stage(
        self, df: DataFrame, target_dir: Folder, dates: Iterable[str] = ()
    ) -> OwnedFolder:
        """Stage rows for ``adopt``, creating partitions for ``dates`` even if they are empty."""
        staging_dir = target_dir.publish(df.to(self.schema), [self.date_column])
        for date in dates:
            (staging_dir / f"{self.date_column}={date}").create()
        return staging_dir

    def adopt(
        self, staging_dir: Folder, write_id: int, kind: str, is_own: bool
    ) -> None:
        """Commit staged partitions. Superseded parts are deleted only if this run wrote them."""
        for date in self._dates_in(staging_dir):
            superseded = self.parts(date) if kind == WHOLE else []
            part = self._part(date, write_id, kind)
            (staging_dir / f"{self.date_column}={date}").move_to(part)
            if is_own:
                self._own_parts[date, part.name] = OwnedFolder(part.spark, part.path)
            for name in superseded:
                if (date, name) in self._own_parts:
                    self._own_parts.pop((date, name)).remove()

    def _is_own_stage(self, staging_dir: Folder) -> bool:
        return self._own_stage is not None and self._own_stage.path == staging_dir.path

    def _dates_in(self, folder: Folder) -> list[str]:
        return [name.partition("=")[2] for name in folder.names(f"{self.date_column}=")]

    def _date(self, date: str) -> Folder:
        return self.folder / f"{self.date_column}={date}"

    def _part(self, date: str, write_id: int, kind: str) -> Folder:
        return self._date(date) / f"part={write_id:012d}_{kind}"

    def _read(self, parts: list[Folder]) -> DataFrame:
        if not parts:
            return create_empty_df(self.folder, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(part.path for part in parts)).select(*self.schema.names)
