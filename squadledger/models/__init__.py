"""Spark ML models for market value, exit risk and player segmentation."""
