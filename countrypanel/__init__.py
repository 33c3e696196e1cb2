"""countrypanel: raw public conflict, disaster, health and risk data to one country-month panel on Spark."""

__version__ = "0.1.0"
