"""Post-launch behaviour reports: visits, pages and products."""
