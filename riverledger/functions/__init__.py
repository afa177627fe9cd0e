"""Column expressions for calendar arithmetic, file names, quantiles, status classes and the map grid."""
