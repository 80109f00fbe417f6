"""Runnable jobs, reference SQL, derived-table writers and table upkeep."""
