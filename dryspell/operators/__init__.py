"""DataFrame operators: ensemble statistics, grids, spatial covers, zonal and regional maths."""
