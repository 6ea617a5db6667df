"""Operations analytics for Kerberos-secured data platforms, on Apache Spark."""

__version__ = "0.1.0"
