"""Jobs that track headlines in the stream and cluster posts into stories and topics."""
