"""Case record analytics: mortality, overdoses, laboratory results and office workload."""
