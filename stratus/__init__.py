"""stratus: a Spark-native weather observation engine.

Raw JSON documents (Bronze) are flattened, validated, deduplicated and unit-converted
into Silver rows, loaded into a stored observation table (Gold) by per-file window
replacement, and summarised into daily, monthly and yearly serve relations, extreme
events, heatwaves, volatility and data-quality reports.

Everything is expressed as DataFrame functions so Catalyst plans the work; nothing
loops over locations or dates on the driver.
"""

__version__ = "0.1.0"
