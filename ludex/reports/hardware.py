"""Reports on the system requirements of catalog titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.dates import catalog_year
from ludex.functions.hardware import CPU_TIERS, cpu_level
from ludex.operators.ordering import exact_quantiles
from ludex.scratch import materialize

MACHINE_RAM_GB = (2, 4, 8, 16)
MACHINE_DISK_GB = (10, 50, 100, 500)
HIGH_CPU_TIERS = (CPU_TIERS["i7"], CPU_TIERS["i9"])


def titles_by_cpu_and_review(cleaned_records: DataFrame) -> DataFrame:
    """Count cleaned records and distinct titles by CPU tier and review label."""
    return cleaned_records.groupBy("cleaned_cpu", "review_summary").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("source_key").alias("n_titles"),
    )


def playable_titles(requirements: DataFrame) -> DataFrame:
    """Return the count and share of playable titles for each machine configuration.

    A title is playable if the machine satisfies all of its requirement rows.
    Titles are pre-aggregated by minimum required configuration, which yields at most 125 rows.
    """

    def round_up_to_size(required_gb: Column, sizes: tuple[int, ...]) -> Column:
        return F.least(*[F.when(required_gb <= size, size) for size in sizes])

    min_configs = (
        requirements.dropna(subset="game_id")
        .groupBy("game_id")
        .agg(
            F.max(
                F.coalesce(cpu_level(F.col("cleaned_cpu")), F.lit(len(CPU_TIERS)))
            ).alias("level"),
            round_up_to_size(F.max("minimum_ram_gb"), MACHINE_RAM_GB).alias("ram_gb"),
            round_up_to_size(F.max("minimum_rom_gb"), MACHINE_DISK_GB).alias("disk_gb"),
        )
    )
    config_counts = min_configs.groupBy("level", "ram_gb", "disk_gb").count()
    machines = (
        config_counts.agg(
            F.collect_list(F.struct("*")).alias("classes"),
            F.sum("count").alias("n_all"),
        )
        .select(
            "*", F.posexplode(F.lit(list(CPU_TIERS.values()))).alias("level", "cpu")
        )
        .withColumn("ram_gb", F.explode(F.lit(list(MACHINE_RAM_GB))))
        .withColumn("disk_gb", F.explode(F.lit(list(MACHINE_DISK_GB))))
    )

    def add_playable_count(acc: Column, min_config: Column) -> Column:
        cpu_ok, ram_ok, disk_ok = (
            min_config[field] <= F.col(field)
            for field in ("level", "ram_gb", "disk_gb")
        )
        return acc + F.when(cpu_ok & ram_ok & disk_ok, min_config["count"]).otherwise(0)

    counts = machines.withColumn(
        "n_titles", F.aggregate("classes", F.lit(0).cast("long"), add_playable_count)
    )
    return counts.select(
        "cpu",
        "ram_gb",
        "disk_gb",
        "n_titles",
        F.try_divide("n_titles", "n_all").alias("share"),
    )


def requirements_by_year(games: DataFrame) -> DataFrame:
    """Compute exact RAM and storage quantiles and the share of titles requiring a high-end CPU, per release year."""
    requirements = materialize(
        games.select(
            catalog_year(F.col("release_date")).alias("release_year"),
            F.col("cleaned_cpu").isin(*HIGH_CPU_TIERS).alias("high_cpu"),
            F.col("minimum_ram_gb").alias("ram"),
            F.col("minimum_rom_gb").alias("rom"),
        ).dropna(subset="release_year")
    )
    sizes = requirements.unpivot("release_year", ["ram", "rom"], "part", "gb")

    def pivot_quantile(component: str, quantile: str) -> Column:
        return F.max(F.when(F.col("part") == component, F.col(quantile))).alias(
            f"{quantile}_{component}_gb"
        )

    quantiles = (
        exact_quantiles(sizes, ["release_year", "part"], "gb", median=0.5, p90=0.9)
        .groupBy("release_year")
        .agg(
            pivot_quantile("ram", "median"),
            pivot_quantile("rom", "median"),
            pivot_quantile("rom", "p90"),
        )
    )
    previous_year = quantiles.select(
        (F.col("release_year") + 1).alias("release_year"),
        F.col("median_rom_gb").alias("previous_median_rom_gb"),
    )
    counts = requirements.groupBy("release_year").agg(
        F.count("*").alias("n_titles"),
        (F.count_if("high_cpu") / F.count("*")).alias("high_cpu_share"),
    )
    joined = counts.join(quantiles, "release_year", "left").join(
        previous_year, "release_year", "left"
    )
    return joined.select(
        "release_year",
        "n_titles",
        *quantiles.columns[1:],
        "high_cpu_share",
        "previous_median_rom_gb",
    )
