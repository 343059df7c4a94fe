"""Estimation and prediction models. All data scans run in Spark; only fixed-size aggregates are collected."""
