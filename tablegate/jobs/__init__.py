"""Jobs that read, validate, write and report: feed loads, rule suites and the pipeline that runs both."""
