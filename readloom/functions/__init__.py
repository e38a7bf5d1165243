"""Column expressions and small vectorised kernels for bases, qualities, flags and CIGARs."""
