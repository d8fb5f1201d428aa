"""Jobs that detect emerging trends and measure author activity, reach and latency."""
