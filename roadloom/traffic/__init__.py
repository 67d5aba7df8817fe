"""Traffic reports: volumes, speeds, daily patterns and jams."""
