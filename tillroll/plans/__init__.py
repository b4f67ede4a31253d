"""Reports, estimates and generators composed from the operators."""
