"""The retail model: table specifications, silver and gold builders, reports and jobs."""
