"""Device activity reports: daily active devices, lifecycle and app versions."""
