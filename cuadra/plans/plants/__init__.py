"""Plant plans: machines, shifts and maintenance."""
