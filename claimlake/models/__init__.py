"""Statistical models of patients and claims, fitted without sampling and reproducible on rerun."""
