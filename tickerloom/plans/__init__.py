"""Trading plan generation, status tracking, notifications and outcome-based tuning."""
