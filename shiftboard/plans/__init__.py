"""Jobs: the daily feeds, the consolidated report and the data-quality reports."""
