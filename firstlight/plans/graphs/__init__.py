"""Reports that run iterative algorithms on the device-account graph and the page graph."""
