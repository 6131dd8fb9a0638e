"""The item extract, the item report and the monthly job that saves and publishes the report."""
