"""Distance, path and connectivity algorithms for directed graphs given as `(src, dst, weight)` edge lists."""
