"""Jobs that analyse energy spectra, which help identify the material behind a high count."""

from pyspark.sql import DataFrame, SparkSession

from gammatlas.operators import spectra
from gammatlas.operators.filters import filter_has_detector_id, filter_valid_counts
from gammatlas.presets import BACKGROUND_CAP
from gammatlas.sources.tables import Source, read_table, reads_spectra
from gammatlas.sources.workspace import materialize


@reads_spectra
def detector_summed_spectra(spark: SparkSession, source: Source) -> DataFrame:
    """Validate spectra and sum them per detector, to check calibration and electronic noise."""
    records = filter_has_detector_id(read_table(spark, source, "spectral_readings"))
    return materialize(spectra.sum_spectra(records, "detector_id"))


@reads_spectra
def alarm_net_spectrum(
    spark: SparkSession, source: Source, *, cap: int = BACKGROUND_CAP
) -> DataFrame:
    """Subtract the background spectrum from the alarm spectrum to find channels with an excess."""
    return spectra.net_spectrum(
        filter_valid_counts(read_table(spark, source, "spectral_readings")), cap
    )


@reads_spectra
def spectrum_anomaly_scores(
    spark: SparkSession, source: Source, *, cap: int = BACKGROUND_CAP
) -> DataFrame:
    """Fit a model of background spectral shapes and compute an anomaly score per spectrum."""
    records = filter_valid_counts(read_table(spark, source, "spectral_readings"))
    scoring_input = records.select("detector_id", "epoch_s", "gamma_cps", "spectrum")
    return spectra.score_shape_anomalies(scoring_input, cap)
