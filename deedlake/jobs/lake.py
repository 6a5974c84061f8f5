"""Storage paths for the data lake's datasets."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Root paths of the three layers, which may be separate buckets. Jobs write only to their subdirectories."""

    bronze_root: str
    silver_root: str
    gold_root: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return a lake with all layers under one root directory."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")

    @property
    def bronze(self) -> str:
        """Path to the unmodified source records, stored as CSV."""
        return f"{self.bronze_root}/sales"

    @property
    def held_deliveries(self) -> str:
        """Path to the lines of deliveries that failed the quality gate."""
        return f"{self.bronze_root}/held_deliveries"

    @property
    def malformed_lines(self) -> str:
        """Path to the quarantine for CSV lines that do not match their file's header."""
        return f"{self.bronze_root}/malformed_lines"

    @property
    def silver(self) -> str:
        """Path to the main dataset of accepted sales."""
        return f"{self.silver_root}/sales"

    def silver_copy(self, name: str) -> str:
        """Return the path to a partitioned copy of the accepted sales."""
        return f"{self.silver_root}/sales_{name}"

    @property
    def quarantine(self) -> str:
        """Path to the raw rows that failed silver validation."""
        return f"{self.silver_root}/quarantine"

    @property
    def history(self) -> str:
        """Path to the full version history of each sale."""
        return f"{self.silver_root}/sale_history"

    @property
    def gold_parquet(self) -> str:
        """Path to the published sales, stored as Parquet."""
        return f"{self.gold_root}/sales_parquet"

    @property
    def gold_csv(self) -> str:
        """Path to the published sales, stored as CSV without a header."""
        return f"{self.gold_root}/sales_csv"

    @property
    def gold_set_aside(self) -> str:
        """Path to the silver rows that are incompatible with the serving table."""
        return f"{self.gold_root}/set_aside"

    @property
    def gold_tables(self) -> str:
        """Storage location of the serving table when it is registered in the Spark catalog."""
        return f"{self.gold_root}/tables"

    @property
    def gold_star(self) -> str:
        """Path to the fact and dimension tables for BI tools."""
        return f"{self.gold_root}/star"

    def progress(self, run_id: str) -> str:
        """Return the path to a refresh run's per-layer completion markers."""
        return f"{self.bronze_root}/runs/{run_id}"
