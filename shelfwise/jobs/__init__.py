"""Runnable jobs of (spark, data folder): each reads the raw feeds under the
folder, builds one plan and, where the job publishes, stores its tables."""
